"""Detect credentials in text, and distinguish live ones from copied examples by how widely they occur.

Regex detectors extract candidates. For each candidate's hash, distinct repositories and owners are then counted across
the corpus: a value found under many owners is a documentation example, while a random-looking value with a single
owner is probably live. Only hashes and positions are shuffled or stored, never the values themselves.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemesh.llm.frames import row_key, stored, join_row_annotations
from tastemesh.operators.joins import lookup_table


class Detector(NamedTuple):
    """A regex whose capture `group` is a candidate secret if it has at least `min_length` characters.

    The group must end where the match ends. A `tentative` detector's candidates are reported only if they are
    classified as live or shared.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


# Match the body of a PEM key, after any header lines. Line breaks may be escaped, as in JSON. Spaces and tabs are
# allowed only if the END marker follows, so that the match for a truncated key does not run into the text after it.
_LINE_BREAK_PATTERN = r"(?:\s|\\++[nr])++"
_KEY_BODY_PATTERN = (
    r"[A-Za-z0-9+/\\]{40}(?:[A-Za-z0-9+/=\\\s]*+(?=-----END)|[A-Za-z0-9+/=\\\r\n]*+)"
)
_PRIVATE_KEY_PATTERN = rf" PRIVATE KEY(?: BLOCK)?-----{_LINE_BREAK_PATTERN}(?:[\w-]++:[^\r\n\\]*+{_LINE_BREAK_PATTERN})*+({_KEY_BODY_PATTERN})"
# Exclude the letter of an escaped line break or tab from the token that follows it.
_OPAQUE_TOKEN_PATTERN = (
    r"(?<!\w)(?=\w{20})(?:(?<=\\)[nrt])?+(?=\w*[0-9])(?=\w*[a-z])(?=\w*[A-Z])(\w++)"
)

# Assigned values, access key ids and hex strings, followed by the tentative detectors: publicly documented token
# prefixes, passwords in URLs, PEM private key bodies, and long tokens that mix digits, uppercase and lowercase.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
    Detector(
        "vendor",
        r"(?:gh[opsru]_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{20,}",
        tentative=True,
    ),
    Detector(
        "url_password", r"://[^\s/:@]++:([^\s/@]{8,}+)(?=@)", group=1, tentative=True
    ),
    Detector("private_key", _PRIVATE_KEY_PATTERN, group=1, tentative=True),
    Detector("opaque", _OPAQUE_TOKEN_PATTERN, group=1, min_length=20, tentative=True),
)

# Placeholder indicators: common keywords, sequential characters, or one character repeated at least eight times.
# Only letter repeats ignore case: Java's case-insensitive backreference to an emoji reads past the end of the text.
_PLACEHOLDER_PATTERN = r"(?i:example|sample|dummy|placeholder|changeme|redacted|your[_-]|1234567|abcdefg|([a-z])\1{7,}+)|(.)\2{7,}+"
# Minimum fraction of the value that the indicators must cover. Real keys contain them too, in headers or by chance.
_PLACEHOLDER_FRACTION = 0.25


@dataclass(frozen=True)
class SecretRule:
    """Detectors and thresholds for classifying candidate secrets.

    A value is an `example` if it occurs under at least `example_owners` owners and in at least `example_repositories`
    repositories. Otherwise it is a `placeholder` if it matches the placeholder heuristics or has fewer than
    `min_distinct_characters`. Remaining values are `live` if they have one owner, and `shared` if they have several.
    """

    detectors: tuple[Detector, ...] = DETECTORS
    example_owners: int = 5
    example_repositories: int = 10
    min_distinct_characters: int = 6


def find_secrets(
    documents: DataFrame, owner: str, repository: str, rule: SecretRule = SecretRule()
) -> DataFrame:
    """Add `secrets`, an array of `kind, start, end, verdict, owners, repositories`, ordered by start and detector.

    Offsets are in code points, with an exclusive end; `byte_start` and `byte_end` are the UTF-8 byte offsets. `owner`
    and `repository` are column names. Distinct repositories are counted per owner, with null treated as an ordinary
    value, so duplicate rows do not affect the counts. A null text has no secrets. All rows and columns are preserved,
    except that an existing `secrets` column is replaced.
    """
    annotated = join_row_annotations(
        documents,
        _collect_secrets_per_document(_spans(documents, owner, repository, rule)),
    )
    return annotated.withColumn("secrets", F.coalesce("secrets", F.array()))


def redact_secrets(
    documents: DataFrame,
    owner: str,
    repository: str,
    rule: SecretRule = SecretRule(),
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace every span reported by `find_secrets`, except examples, with `mask`. Overlapping spans share one mask.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    spans = _spans(documents, owner, repository, rule).where(
        F.col("verdict") != "example"
    )
    findings = lookup_table(
        _collect_secrets_per_document(
            spans.withColumn("masked_to", _max_previous_end())
        )
    )
    joined = documents.join(findings, row_key(documents) == findings["row_key"], "left")
    annotated = joined.select(
        F.struct(documents["*"]).alias("row"),
        documents["text"].cast("binary").alias("bytes"),
        findings["secrets"],
    )

    def slice_text(start: Column, end: Column) -> Column:
        return F.substring("bytes", start + 1, end - start).cast("string")

    def text_before(span: Column) -> Column:
        start = F.coalesce(span["masked_to"], F.lit(0))
        return F.when(
            span["byte_start"] >= start, slice_text(start, span["byte_start"])
        )

    suffix = slice_text(F.array_max("secrets.byte_end"), F.length("bytes"))
    redacted = F.array_join(
        F.array_append(F.transform("secrets", text_before), suffix), mask
    )
    text = F.when(F.isnull("secrets"), F.col("row.text")).otherwise(redacted)
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _spans(
    documents: DataFrame, owner: str, repository: str, rule: SecretRule
) -> DataFrame:
    """Return the candidate spans to report. Tentative spans contained in an earlier span are dropped as redundant."""
    matches = stored(_find_matches(documents, owner, repository, rule))
    verdicts = lookup_table(
        _count_owners_and_repositories(matches.where("is_candidate"), rule)
    )

    window = (
        Window.partitionBy("row_key", "detector")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    deduped = matches.drop("owner", "repository").distinct().repartition("row_key")
    ends = deduped.withColumns(
        {
            "end": F.sum("advance").over(window),
            "byte_end": F.sum("byte_advance").over(window),
        }
    )
    starts = {
        "start": F.col("end") - F.col("length"),
        "byte_start": F.col("byte_end") - F.col("byte_length"),
    }
    classified = (
        ends.withColumns(starts).where("is_candidate").join(verdicts, "value_hash")
    )

    reported = classified.where(
        ~F.col("tentative") | F.col("verdict").isin("live", "shared")
    )
    is_redundant = F.col("tentative") & (
        F.col("byte_end") <= F.coalesce(_max_previous_end(), F.lit(0))
    )
    return (
        reported.withColumn("redundant", is_redundant)
        .where("NOT redundant")
        .select(
            "row_key",
            "start",
            "detector",
            "kind",
            "end",
            "byte_start",
            "byte_end",
            "verdict",
            "owners",
            "repositories",
        )
    )


def _find_matches(
    documents: DataFrame, owner: str, repository: str, rule: SecretRule
) -> DataFrame:
    """Return one row per match. `advance` is its end offset relative to the end of the detector's previous match."""
    patterns = [F.lit(detector.pattern) for detector in rule.detectors]
    scanned = documents.select(
        row_key(documents).alias("row_key"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        "text",
        *(
            F.regexp_extract_all("text", pattern, 0).alias(f"found_{index}")
            for index, pattern in enumerate(patterns)
        ),
    )

    def build_struct(index: int, detector: Detector) -> Column:
        matches = F.col(f"found_{index}")
        values = (
            F.regexp_extract_all("text", patterns[index], detector.group)
            if detector.group
            else matches
        )
        gaps = F.slice(F.split("text", patterns[index]), 1, F.size(matches))
        zipped = F.when(
            F.size(matches) > 0,
            F.arrays_zip(
                gaps.alias("gap"), matches.alias("whole"), values.alias("value")
            ),
        )
        metadata = (
            F.lit(getattr(detector, name)).alias(name)
            for name in ("kind", "min_length", "tentative")
        )
        return F.struct(
            F.lit(index).alias("detector"), *metadata, zipped.alias("steps")
        )

    per_detector = F.inline(
        F.array(
            *(
                build_struct(index, detector)
                for index, detector in enumerate(rule.detectors)
            )
        )
    )
    detected = scanned.select("row_key", "owner", "repository", per_detector)
    exploded = detected.select("*", F.posexplode("steps").alias("number", "step"))
    value = F.col("step.value")
    consumed_text = F.concat("step.gap", "step.whole")
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= rule.min_distinct_characters
    )
    is_placeholder = F.length(F.regexp_replace(value, _PLACEHOLDER_PATTERN, "")) <= (
        1 - _PLACEHOLDER_FRACTION
    ) * F.length(value)
    derived_columns = {
        "advance": F.length(consumed_text),
        "byte_advance": F.octet_length(consumed_text),
        "length": F.length(value),
        "byte_length": F.octet_length(value),
        "is_candidate": F.length(value) >= F.col("min_length"),
        "value_hash": F.unhex(F.sha2(value, 256)),
        "looks_live": has_enough_distinct_chars & ~is_placeholder,
    }
    return exploded.withColumns(derived_columns).drop("steps", "step", "min_length")


def _count_owners_and_repositories(
    candidates: DataFrame, rule: SecretRule
) -> DataFrame:
    """Count each value's distinct owners and repositories, and assign its verdict.

    Aggregates in stages to avoid skew: a very common value reaches its final task as one row per upstream task.
    """
    per_repository = candidates.select(
        "value_hash", "looks_live", "owner", "repository"
    ).distinct()
    per_owner = per_repository.groupBy("value_hash", "looks_live", "owner").count()
    per_value = per_owner.groupBy("value_hash", "looks_live").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    is_example = (F.col("owners") >= rule.example_owners) & (
        F.col("repositories") >= rule.example_repositories
    )
    verdict = F.when(is_example, "example").when(~F.col("looks_live"), "placeholder")
    return per_value.withColumn(
        "verdict", verdict.when(F.col("owners") == 1, "live").otherwise("shared")
    ).drop("looks_live")


def _max_previous_end() -> Column:
    """Return the maximum `byte_end` of a document's preceding spans, or null for its first span."""
    preceding = (
        Window.partitionBy("row_key")
        .orderBy("start", "detector")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max("byte_end").over(preceding)


def _collect_secrets_per_document(spans: DataFrame) -> DataFrame:
    span = F.struct(*spans.drop("row_key").columns)
    return spans.groupBy("row_key").agg(
        F.sort_array(F.collect_list(span)).alias("secrets")
    )
