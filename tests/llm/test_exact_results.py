"""Digests, sizes and token ids of whole jobs against plain Python, on made-up rows."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from logtrail.llm import queries


@pytest.fixture(scope="module")
def texts() -> dict:
    pick = random.Random(3)
    words = ["river", "Straße", "don't", "42", "naïve", "\n", "数据", "end."]
    made = {i: " ".join(pick.choices(words, k=pick.choice([1, 20, 150, 900]))) for i in range(300)}
    return made | {300: None, 301: "", 302: "one two " * 4000}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("made"))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(i, f"http://a.example/{i}", t) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path


def test_shards_are_evenly_filled(spark, texts, folder):
    filled = dict.fromkeys(range(queries.SHARDS), 0)
    for row in queries.document_shards(spark, folder).collect():
        assert row["size"] == len((texts[row.doc_id] or "").encode()) + 8
        filled[row.shard] += row["size"]
    others = sorted(filled.values())[:-1]  # the longest text alone is more than a fair share
    assert max(others) - min(others) <= 0.02 * max(others)


def test_payload_digests(spark, texts, folder):
    rows = {r.page_id: r for r in queries.archived_pages(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for page, text in texts.items():
        payload = (text or "").encode()
        assert (rows[page].payload_bytes, rows[page].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())


def test_pieces_hold_the_tokenizers_ids(spark, texts, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, total = set(), 0
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            want.add((doc, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    rows = queries.packed_sequences(spark, folder).collect()
    assert len(rows) == len(want) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want
    assert len({r.sequence_id for r in rows}) <= -(-total // 2048) + 1


def test_decoded_texts_equal_the_library(spark, texts, folder):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in queries.piece_encoded_documents(spark, folder).collect():
        ids = [*library.encode(texts[row.doc_id] or ""), 2]
        assert (row.n_tokens, row.decoded_sha256) == (len(ids), hashlib.sha256(library.decode(ids).encode()).hexdigest())
