"""Incremental secret scanning of version histories, using only Spark built-in functions.

Each file version is identified by its blob, the SHA-256 of its text. A ledger records which rule
versions each blob has been scanned with, and their findings. A scan processes the (blob, rule)
pairs missing from the ledger, then joins the findings back to every path and version with that
blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    element_at,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadwright.frames import create_empty_df
from loadwright.functions.rows import any_of, columns
from loadwright.llm.documents import text_or_empty
from loadwright.llm.sieve import mark
from loadwright.operators.joins import lookup_join
from loadwright.scratch import materialize
from loadwright.targets.table import Table

_FINDINGS_TYPE = "array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex `pattern`.

    The pattern must not match the empty string. A match is dropped, and not retried, if its
    capture `group` is shorter than `min_length`.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. It changes whenever the rule is edited."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
# Published formats of other credentials.
EXTENDED_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)
RULES = BASE_RULES + EXTENDED_RULES


@dataclass(frozen=True)
class Scan:
    """The `findings` of a scan and the number of newly scanned (blob, rule version) pairs."""

    findings: DataFrame
    pairs_scanned: int


def _match_lengths(rule: Rule) -> Column:
    """Return each match's length, preceding gap and `min_length` check, if the rule is pending."""
    text, pattern = col("text"), lit(rule.pattern)
    full_matches = regexp_extract_all(text, pattern, 0).alias("whole")
    captures = regexp_extract_all(text, pattern, rule.group).alias("value")
    lengths = transform(
        arrays_zip(split(text, pattern).alias("gap"), full_matches, captures),
        lambda match, index: struct(
            lit(rule.version).alias("rule"),
            index.alias("index"),
            length(match["gap"]).alias("gap"),
            length(match["whole"]).alias("length"),
            (length(match["value"]) >= rule.min_length).alias("passes"),
        ),
    )
    has_pending_match = array_contains("rules", rule.version) & text.rlike(rule.pattern)
    return when(has_pending_match, lengths).otherwise(array())


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `findings` for each `blob` whose `text` matches one of its pending `rules`."""
    matches = blobs.select(
        "blob", inline(concat(*map(_match_lengths, rules)))
    ).distinct()
    # Spark does not return match offsets, so compute them as a running sum of gaps and lengths.
    window = Window.partitionBy("blob", "rule").orderBy("index")
    with_offsets = matches.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    finding = struct("rule", (col("end") - col("length")).alias("start"), "end")
    return (
        with_offsets.where("passes")
        .groupBy("blob")
        .agg(collect_list(finding).alias("findings"))
    )


def _read_ledger(ledger: Table) -> DataFrame:
    if ledger.exists():
        return ledger.read()
    return create_empty_df(ledger.spark, StructType.fromDDL(_LEDGER_SCHEMA))


def _scan_pending_blobs(
    contents: DataFrame, locations: DataFrame, ledger: Table, rules: Sequence[Rule]
) -> int:
    """Scan and record the (blob, rule) pairs missing from the ledger, and return their count."""
    # Read each blob from a single location, so that duplicates add no scanning work.
    blobs = locations.groupBy("blob").agg(F.min("place_hash").alias("place_hash"))
    scanned = (
        _read_ledger(ledger)
        .groupBy("blob")
        .agg(flatten(collect_set("rules")).alias("met"))
    )
    missing_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("met", array())
    )
    pending = materialize(
        blobs.join(scanned, "blob", "left")
        .select("blob", "place_hash", missing_versions.alias("rules"))
        .where(size("rules") > 0),
        **{
            rule.version: count_if(array_contains("rules", rule.version))
            for rule in rules
        },
    )
    if not pending.count:
        return 0
    pending_rules = [rule for rule in rules if pending.metrics[rule.version]]
    # Filter pending texts before the join, so that only those with a match can be shuffled.
    marked, maybe_pending = mark(
        contents, col("place_hash"), pending.rows.select("place_hash")
    )
    pending_text = when(maybe_pending, col("text"))
    candidates = marked.where(
        any_of(pending_text.rlike(rule.pattern) for rule in pending_rules)
    )
    # With a plain join, Spark would hash every text again just to null-check the join key.
    hashed = candidates.select("place_hash", _blob_hash(), "text")
    matched_blobs = lookup_join(hashed, pending.rows, ["place_hash", "blob"], "inner")
    entries = pending.rows.join(
        _scan_blobs(matched_blobs, pending_rules), "blob", "left"
    )
    ledger.append(entries.select("blob", "rules", col("findings").cast(_FINDINGS_TYPE)))
    return sum(pending.metrics.values())


def _blob_hash() -> Column:
    return unhex(sha2("text", 256)).alias("blob")


def scan_versions(
    versions: DataFrame,
    ledger: Table,
    place: Sequence[str] = ("path", "version"),
    rules: Sequence[Rule] = RULES,
) -> Scan:
    """Find secrets in each row's `text`, skipping (blob, rule) pairs already in `ledger`.

    The findings have one row per row of `versions`, including duplicates, with the nullable
    location columns named in `place` and `spans`. Each span has `kind`, `start` and an exclusive
    `end`, in code points. Spans are sorted by start and then by the order of `rules`. Null texts
    are treated as empty and have no spans, and long texts are not truncated. Other columns are
    ignored, and empty input returns no rows.

    The ledger append is atomic, so a failed scan is safe to retry. Findings from rules that have
    since been edited or removed are not reported.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "a scan needs at least one rule, and each needs a kind of its own"
        )
    contents = versions.select(
        struct(*columns(place)).alias("place"),
        xxhash64(*columns(place)).alias("place_hash"),
        text_or_empty().alias("text"),
    )
    locations = materialize(contents.select("place", "place_hash", _blob_hash())).rows
    pairs_scanned = _scan_pending_blobs(contents, locations, ledger, rules)

    rule_rank = array_position(lit([rule.version for rule in rules]), col("rule")).cast(
        "int"
    )
    current_findings = (
        _read_ledger(ledger)
        .select("blob", inline("findings"))
        .where(rule_rank > 0)
        .groupBy("blob")
        .agg(
            collect_set(struct("start", rule_rank.alias("rank"), "end")).alias("found")
        )
    )
    kinds = lit([rule.kind for rule in rules])
    spans = transform(
        sort_array(coalesce("found", array())),
        lambda finding: struct(
            element_at(kinds, finding["rank"]).alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        ),
    )
    # Materializing both sides lets Spark split a skewed join key (a common blob) across tasks.
    joined = locations.join(materialize(current_findings).rows, "blob", "left")
    return Scan(joined.select("place.*", spans.alias("spans")), pairs_scanned)
