"""Detect secrets in documents, using owner counts to distinguish leaks from published examples.

Regex patterns find candidates, then distinct repositories and owners are counted per secret hash
across the corpus. A tutorial key appears under many unrelated owners, while a leaked key appears
under one, however often it is repeated. Secrets are shuffled and reported only as hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.functions.columns import ColumnOrName, column
from closebook.llm.expressions import (
    bind,
    match_end_offsets,
    prefix_scan,
    row_struct,
    text_or_empty,
)
from closebook.operators.joins import lookup_join
from closebook.runtime import materialize

MASK = "[SECRET]"


class Detector(NamedTuple):
    """A regex whose capture ``group`` contains the secret and must end where the match ends.

    Matches are leftmost and non-overlapping; those with a secret shorter than ``min_length`` are
    then dropped. The pattern runs only on texts that contain ``marker``.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 0


# Generic assignments and hexadecimal strings, then the published formats of common credentials.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", "AKIA"),
    Detector("hex", r"[0-9a-f]{32,}"),
    Detector("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", "_"),
    Detector("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    Detector("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Detector("stripe", r"\b[sr]k_(?:live|test)_[A-Za-z0-9]{16,}", "k_"),
    Detector("google", r"\bAIza[\w-]{35,}", "AIza"),
    Detector("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    Detector("bearer", r"\bBearer ([\w.~+/=-]{20,})", "Bearer ", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", "://", group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s\\]{32,}+)(?=-----END)",
        "PRIVATE KEY",
        group=1,
    ),
)

# Common placeholder values used instead of a real secret.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|(.)\1{7}"
)


@dataclass(frozen=True)
class OwnershipConfig:
    """Owner and repository columns, and the minimum counts to classify a secret as an example.

    Repositories are scoped to their owner. All null owners count as one owner, and all of an
    owner's null repositories count as one repository.
    """

    owner: ColumnOrName = "source"
    repository: ColumnOrName = "doc_id"
    example_owners: int = 5
    example_repositories: int = 10


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, sorted by start offset, then detector.

    Each finding contains its ``kind``, the ``start`` and exclusive ``end`` of the full match in
    code points, the secret's SHA-256 ``digest``, ``n_repositories``, ``n_owners`` and ``verdict``.
    The verdict is ``example`` if the secret is widely copied, ``live`` if it has one owner and does
    not look like a placeholder, and ``unclear`` otherwise. Findings of different kinds may overlap.
    """
    return _with_findings(docs, F.col("doc_id"), ownership)


def mask_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return all rows of ``docs`` with secrets masked, except for widely copied examples.

    Overlapping secrets share one mask. All other text, including nulls, is unchanged. If there is
    an ``n_chars`` column, it is recomputed for masked rows.
    """
    row, secrets = F.col("row"), F.col("secrets")

    def with_text(text: Column) -> Column:
        updated = row.withField("text", text)
        if "n_chars" not in docs.columns:
            return updated
        return updated.withField(
            "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
        )

    masked = bind(
        _mask_text(F.make_valid_utf8(text_or_empty("row.text")), secrets), with_text
    )
    return (
        _with_findings(docs, row_struct(), ownership)
        .withColumn(
            "secrets",
            F.filter("findings", lambda finding: finding["verdict"] != "example"),
        )
        .select(F.when(F.size(secrets) == 0, row).otherwise(masked).alias("row"))
        .select("row.*")
    )


def count_repos_and_owners(occurrences: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``digest``.

    Each step aggregates before the shuffle, so a very common secret does not cause skew.
    """
    repositories = occurrences.select("digest", "owner", "repository").distinct()
    owners = repositories.groupBy("digest", "owner").count()
    return owners.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _with_findings(
    docs: DataFrame, passthrough: Column, ownership: OwnershipConfig
) -> DataFrame:
    # Materialize the generated row ids so they stay stable if a downstream task is retried.
    scanned = materialize(
        docs.select(
            passthrough,
            F.monotonically_increasing_id().alias("row_number"),
            column(ownership.owner).cast("string").alias("owner"),
            column(ownership.repository).cast("string").alias("repository"),
            bind(F.make_valid_utf8(text_or_empty()), _find_candidates).alias(
                "candidates"
            ),
        )
    )
    col_name = scanned.columns[0]
    is_clean = F.size("candidates") == 0
    occurrences = scanned.select(
        "row_number", "owner", "repository", F.inline("candidates")
    )
    finding = F.struct(
        *("start", "detector", "kind", "end", "secret_bytes", "digest"),
        *("n_repositories", "n_owners", _classify_secret(ownership).alias("verdict")),
    )
    findings = (
        lookup_join(occurrences, count_repos_and_owners(occurrences), ["digest"])
        .groupBy("row_number")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    empty_findings = (
        F.array().cast(findings.schema["findings"].dataType).alias("findings")
    )
    flagged = (
        scanned.where(~is_clean)
        .join(findings, "row_number")
        .select(col_name, "findings")
    )
    return scanned.where(is_clean).select(col_name, empty_findings).unionByName(flagged)


def _classify_secret(ownership: OwnershipConfig) -> Column:
    n_owners = F.col("n_owners")
    in_many_repos = F.col("n_repositories") >= ownership.example_repositories
    return (
        F.when(in_many_repos & (n_owners >= ownership.example_owners), "example")
        .when((n_owners == 1) & ~F.col("is_placeholder"), "live")
        .otherwise("unclear")
    )


def _find_candidates(text: Column) -> Column:
    candidates = [
        _run_detector(text, detector, idx) for idx, detector in enumerate(DETECTORS)
    ]
    return F.flatten(F.array_compact(F.array(*candidates)))


def _run_detector(text: Column, detector: Detector, detector_idx: int) -> Column:
    """Return the candidates found by one detector, or null if there are no matches."""
    pattern = F.lit(detector.pattern)

    def build_candidate(hit: Column) -> Column:
        secret, byte_end = hit["secret"], hit["byte_end"]
        byte_start = byte_end - F.octet_length(secret)
        return F.struct(
            (hit["end"] - F.length(hit["match"])).alias("start"),
            hit["end"].alias("end"),
            F.lit(detector_idx).alias("detector"),
            F.lit(detector.kind).alias("kind"),
            F.struct(byte_start.alias("start"), byte_end.alias("end")).alias(
                "secret_bytes"
            ),
            F.sha2(secret, 256).alias("digest"),
            secret.rlike(_PLACEHOLDER).alias("is_placeholder"),
        )

    def locate_matches(matches: Column) -> Column:
        hits = F.arrays_zip(
            matches,
            F.regexp_extract_all(text, pattern, detector.group),
            match_end_offsets(text, pattern, matches, F.length),
            match_end_offsets(text, pattern, matches, F.octet_length),
        ).cast("array<struct<match: string, secret: string, end: int, byte_end: int>>")
        valid_hits = F.filter(
            hits, lambda hit: F.length(hit["secret"]) >= detector.min_length
        )
        return F.when(F.size(matches) > 0, F.transform(valid_hits, build_candidate))

    candidates = bind(F.regexp_extract_all(text, pattern, 0), locate_matches)
    return F.when(text.contains(detector.marker), candidates)


def _mask_text(text: Column, secrets: Column) -> Column:
    """Mask secrets by byte offset, since Spark must scan from the start to find a code point."""

    def rebuild_text(data: Column, ranges: Column, max_ends: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        def mask_span(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_bytes(prev_end, span["start"]), F.lit(MASK)),
            )

        suffix = slice_bytes(F.element_at(max_ends, -1), F.length(data))
        return F.concat_ws("", F.transform(ranges, mask_span), suffix)

    def mask_ranges(data: Column, ranges: Column) -> Column:
        return bind(
            prefix_scan(ranges["end"], F.greatest),
            lambda ends: rebuild_text(data, ranges, ends),
        )

    sorted_ranges = F.sort_array(secrets["secret_bytes"])
    return bind(
        text.cast("binary"),
        lambda data: bind(sorted_ranges, lambda ranges: mask_ranges(data, ranges)),
    )
