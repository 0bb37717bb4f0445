"""Group failed runs by cause, using templates extracted from their error messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    struct,
    to_json,
    transform,
    when,
)

from loadwright.functions.text import is_full_match, null_to_empty
from loadwright.operators.joins import lookup_join
from loadwright.runs.states import failed
from loadwright.scratch import materialize

WILDCARD = "<*>"
NO_MESSAGE = "(no message)"

# Stack frames are stripped because they give an error's location, not its cause. Matches JVM
# frames, Python frames with their source lines, and frames of the form "in <function>".
_STACK_FRAME_PATTERN = (
    r"(?m)\R[ \t]+(?:at \S+(?: ?\(.*\).*)?|\.\.\. \d+ (?:more|common frames omitted)"
    r'|File ".*", line \d+.*(?:\R {4}.*){0,2}|in \S+(?: line \d+)?)$'
)
# Exception class names and error codes identify a cause, so they are never masked.
_ERROR_IDENTIFIER_PATTERN = (
    r"[\w.$]*(?:Exception|Error)\b\S*|[A-Z]{2,5}-\d{4,}:?"
    r"|(?i:HTTP|status|code|errno|error|SQLSTATE):? [0-9][0-9A-Z]{0,4}\b"
)
# Values that vary between failures with the same cause: quoted strings, and tokens that contain a
# digit or the punctuation found inside hostnames, paths and identifiers.
_QUOTED_PATTERN = r"""(?<!\w)('[^']*'|"[^"]*")(?!\w)"""
_NAME_OR_NUMBER_PATTERN = r"\d|\w[._/\\@]\w"
# An indented line or a nested cause starts a new clause.
_CLAUSE_END_PATTERN = r"\R[ \t]+|\s(?=Caused by:)|(?<=Caused by:) +"


def _tokenize_clauses(message: Column) -> Column:
    """Split a message into one token array per clause, masking obviously variable tokens."""

    def mask_token(token: Column) -> Column:
        is_variable = token.rlike(_NAME_OR_NUMBER_PATTERN) & ~is_full_match(
            token, _ERROR_IDENTIFIER_PATTERN
        )
        return when(is_variable, WILDCARD).otherwise(token)

    def tokenize(clause: Column) -> Column:
        return transform(
            regexp_extract_all(clause, lit(rf"{_ERROR_IDENTIFIER_PATTERN}|\S+"), 0),
            mask_token,
        )

    text = regexp_replace(
        regexp_replace(null_to_empty(message), _STACK_FRAME_PATTERN, ""),
        _QUOTED_PATTERN,
        WILDCARD,
    )
    return F.filter(
        transform(split(text, _CLAUSE_END_PATTERN), tokenize),
        lambda tokens: size(tokens) > 0,
    )


def _extract_cause_templates(tokenized: DataFrame) -> DataFrame:
    """Build a `cause` template for each `digest` by masking the rare tokens in its `clauses`.

    Among clauses with the same first token, a template's constant tokens are about equally
    frequent, while its variable tokens are much rarer. A token is therefore masked if its support
    (the number of distinct messages containing it) is at most half the median for its clause.
    """
    tokens = tokenized.select(
        "digest", posexplode("clauses").alias("clause_no", "clause")
    ).select(
        "digest",
        "clause_no",
        col("clause")[0].alias("opening"),
        posexplode("clause").alias("position", "word"),
    )
    support = tokens.groupBy("opening", "word").agg(
        count_distinct("digest").alias("support")
    )
    clause_tokens = (
        lookup_join(tokens, support, ["opening", "word"], "inner")
        .groupBy("digest", "clause_no")
        .agg(
            array_sort(collect_list(struct("position", "word", "support"))).alias(
                "words"
            )
        )
    )
    unmasked_tokens = F.filter("words", lambda token: token.word != WILDCARD)
    supports = array_sort(unmasked_tokens.support)
    median = get(supports, ((size(supports) - 1) / 2).cast("int"))

    def mask_rare_token(token: Column) -> Column:
        is_constant = (token.support * 2 > col("median")) | is_full_match(
            token.word, _ERROR_IDENTIFIER_PATTERN
        )
        return when(is_constant, token.word).otherwise(WILDCARD)

    clause = struct(
        "clause_no", array_join(transform("words", mask_rare_token), " ").alias("text")
    )
    template = array_join(array_sort(collect_list(clause))["text"], " ")
    cause = regexp_replace(template, r"<\*>( <\*>)+", WILDCARD)
    return (
        clause_tokens.withColumn("median", median)
        .groupBy("digest")
        .agg(cause.alias("cause"))
    )


def group_failures_by_cause(runs: DataFrame) -> DataFrame:
    """Return one row per failure cause, so a single alert can cover all affected runs.

    The result has `cause` (a message template), `n_runs`, `n_jobs`, `first_seen`, `last_seen`, and
    the latest run's ID and full message as an example. Each failed run is in exactly one group.
    """
    tokenized = materialize(
        runs.where(failed())
        .withColumn("clauses", _tokenize_clauses(col("error_message")))
        .groupBy("clauses", "job_name")
        .agg(
            count("*").alias("n_runs"),
            F.min("started_on").alias("first_seen"),
            F.max(struct("started_on", "run_id", "error_message")).alias("latest"),
        )
        .withColumn("digest", sha2(to_json("clauses"), 256))
    ).rows
    causes = _extract_cause_templates(tokenized.select("digest", "clauses").distinct())
    cause = coalesce("cause", lit(NO_MESSAGE)).alias("cause")
    return (
        lookup_join(tokenized, causes, ["digest"])
        .groupBy(cause)
        .agg(
            F.sum("n_runs").alias("n_runs"),
            count_distinct("job_name").alias("n_jobs"),
            F.min("first_seen").alias("first_seen"),
            F.max("latest").alias("latest"),
        )
        .select(
            "cause",
            "n_runs",
            "n_jobs",
            "first_seen",
            col("latest.started_on").alias("last_seen"),
            col("latest.run_id").alias("example_run_id"),
            col("latest.error_message").alias("example_message"),
        )
    )
