"""Small made-up tables through every job, against plain Python versions."""

import hashlib
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from logtrail.llm import near_duplicates, queries

WORDS = [f"w{i}" for i in range(60)]
TEXTS = [
    (1, " ".join(WORDS)),
    (2, " ".join(WORDS)),
    (3, " ".join([*WORDS[:-1], "other"])),
    (4, " ".join(reversed(WORDS))),
    (5, None),
    (6, ""),
    (7, " \n\t"),
    (8, "Two Words"),
    (9, "two words"),
    (None, "no id here"),
    (10, "x" * 30_000 + " y" * 3000),
    (11, "write to made.up@example.com or +1 (555) 555-0100, host 10.0.0.256, card 4111 1111 1111 1111"),
    (11, "write to made.up@example.com or +1 (555) 555-0100, host 10.0.0.256, card 4111 1111 1111 1111"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with small odd tables, and one with the same tables empty."""
    full, empty = (str(tmp_path_factory.mktemp(n)) for n in ("full", "empty"))
    pages = [(1, "http://A.example.com/en/1", "<p>a</p>"), (2, None, "<p>a</p>"), (2, "x://h\r\n", "<p>a</p>"), (3, "no host", None), (None, "http://b.net/es/?q=1", "a\r\n\r\nWARC/1.1\r\n\r\n")]
    turns = [(1, 1, "assistant", "<s\\> é"), (1, 0, "user", None), (1, 0, "user", None), (None, None, None, "[/INST]")]
    vectors = [(i, [float(i % 7), -1.5 * i, 0.25]) for i in range(0, 240)] + [(100, [1.0, 2.0, 3.0]), (7, None), (8, [float("nan"), 1.0, 1.0]), (9, [None, 1.0, 1.0])]
    made = {
        "documents": ([(i, t, "en", "made up", len(t or "")) for i, t in TEXTS], "doc_id long, text string, lang string, source string, n_chars long"),
        "pages": (pages, "page_id long, url string, html string"),
        "conversations": (turns, "conv_id long, turn long, role string, text string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in made.items():
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


JOBS = [
    queries.document_shards, queries.archived_pages, queries.url_verdicts, queries.near_duplicate_documents, queries.quality_judgements,
    queries.personal_data_spans, queries.packed_sequences, queries.piece_encoded_documents, queries.largest_products, corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, tables, job):
    assert job(spark, tables[1]).count() == 0


def test_shards_keep_equal_texts_together(spark, tables):
    rows = queries.document_shards(spark, tables[0]).collect()
    assert sorted(r.text_crc32 for r in rows) == sorted(zlib.crc32((t or "").encode()) for _, t in TEXTS)
    shards = {}
    for r in rows:
        assert shards.setdefault(r.text_crc32, r.shard) == r.shard and 0 <= r.shard < 24
    for shard in set(shards.values()):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_archives_come_back_whole(spark, tables):
    rows = queries.archived_pages(spark, tables[0]).collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in rows)
    assert [g[:2] for g in got] == [(0, 17), (1, 8), (2, 8), (2, 8), (3, 0)]
    assert sorted(g[2] for g in got) == ["response"] * 3 + ["revisit"] * 2
    assert {g[3] for g in got if g[2] == "revisit"} == {2}


def test_longest_url_rule_decides(spark, tables):
    rows = queries.url_verdicts(spark, tables[0]).collect()
    assert len(rows) == 5
    assert {(r.host, r.rule, r.verdict) for r in rows if r.rule} == {("a.example.com", "example.com/en/", "block"), ("b.net", "net/es/", "block")}


def test_near_duplicates_match_exact_sets(spark, tables):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    rows = queries.near_duplicate_documents(spark, tables[0]).collect()
    assert sorted(r.n_shingles for r in rows) == sorted(len(shingles(t)) for _, t in TEXTS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, None: None, 10: 10, 11: 11}
    sets = near_duplicates.shingle_sets([t for _, t in TEXTS])
    assert all((np.diff(s.astype(object)) > 0).all() for s in sets if len(s) > 1)


def test_personal_data_is_found(spark, tables):
    found = [r for r in queries.personal_data_spans(spark, tables[0]).collect() if r.doc_id == 11]
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [(1, 0, 1, 1)] * 2


def test_sequences_hold_every_piece_without_gaps(spark, tables):
    rows = queries.packed_sequences(spark, tables[0]).collect()
    assert {r.doc_id for r in rows} == {i for i, _ in TEXTS}
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048


def test_piece_encoding_equals_the_library(spark, tables):
    import os

    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = sorted(hashlib.sha256(" ".join(map(str, [*library.encode(t or ""), 2])).encode()).hexdigest() for _, t in TEXTS)
    assert sorted(r.ids_sha256 for r in queries.piece_encoded_documents(spark, tables[0]).collect()) == want


def test_products_equal_brute_force(spark, tables):
    vectors = [(i, v) for i, v in [(i, [float(i % 7), -1.5 * i, 0.25]) for i in range(240)] + [(100, [1.0, 2.0, 3.0])]]
    whole = np.floor(1024 * np.array([v for _, v in vectors])).astype(np.int64)
    want = []
    for q, (i, _) in enumerate(vectors):
        if i % 100 == 0:
            scored = sorted((-int(whole[q] @ whole[j]), k) for j, (k, _) in enumerate(vectors) if j != q)
            want += [(i, rank, k, -s) for rank, (s, k) in enumerate(scored[:10], 1)]
    assert sorted(tuple(r) for r in queries.largest_products(spark, tables[0]).collect()) == sorted(want)


def test_pipeline_stages_keep_columns(spark, tables):
    docs = spark.read.parquet(f"{tables[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables[0]).dtypes == docs.dtypes
    kept = corpus_pipeline.keep_one_of_each(spark, docs, tables[0]).collect()
    assert len(kept) == len(TEXTS) - 4
