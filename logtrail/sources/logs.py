"""Selecting service log files and raw lines by service folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Service folders below the log root. A service either owns every folder that
# starts with a prefix (one folder per deployment) or one exact folder.
SERVICE_FOLDERS = {
    "provisioning": ("prefix", "svc-provisioning."),
    "billing": ("exact", "svc-billing.core-api"),
    "checklist": ("exact", "svc-checklist.checklist-api"),
    "bridge": ("prefix", "svc-bridge."),
    "integration": ("exact", "svc-integration.raw"),
}

# The bronze services ingested from JSON files (the integration service is kept raw).
BRONZE_SERVICES = ("provisioning", "billing", "checklist", "bridge")


def service_glob(root: str, service: str, year: str | None = "2024") -> str:
    """File glob for one service: folder, then year, then month/day/hour/file.

    ``year=None`` takes every year folder.
    """
    kind, name = SERVICE_FOLDERS[service]
    folder = f"{name}*" if kind == "prefix" else name
    return f"{root.rstrip('/')}/{folder}/{year or '*'}/*/*/*/*"


def path_in_service(path: F.Column, service: str, year: str | None = "2024", root: str = "logs") -> F.Column:
    """Predicate on a relative path column mirroring :func:`service_glob`."""
    kind, name = SERVICE_FOLDERS[service]
    folder = r"[^/]*" if kind == "prefix" else ""
    yr = year or r"[^/]+"
    pattern = "^" + escape_pattern(f"{root}/{name}") + folder + "/" + yr + r"/[^/]+/[^/]+/[^/]+/[^/]+$"
    return path.rlike(pattern)


def escape_pattern(text: str) -> str:
    """``text`` as a regular expression that matches just it."""
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def path_of_integration(path: F.Column, root: str = "logs") -> F.Column:
    """Whether a file belongs to the integration service, in any year."""
    return path.startswith(f"{root}/{SERVICE_FOLDERS['integration'][1]}/")


def integration_raw_lines(log_lines: DataFrame, root: str = "logs") -> DataFrame:
    """Unparsed lines of the integration service, any year: ``value``, ``record_file_path``."""
    return log_lines.filter(path_of_integration(F.col("file_path"), root)).select(
        "value", F.col("file_path").alias("record_file_path")
    )
