"""Secret detection that uses corpus-wide owner counts to separate live secrets from examples.

Regex rules find candidates. A value shared by many owners is a copied example; a random-looking
value with only one or two owners is probably live. Values are compared by SHA-256, so plaintext
never appears in results or shuffles. Only built-in Spark expressions are used.
"""

import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from cabtally.llm.arrays import prefix_scan, evaluate_once
from cabtally.llm.corpus import DOC_KEY_COLUMNS, select_with_key
from cabtally.operators.keys import join_null_safe, join_salted
from cabtally.workspace import materialize


class SecretRule(NamedTuple):
    """A regex rule matching ``lead`` followed by ``value``, leftmost first and non-overlapping.

    Matches whose value is shorter than ``shortest`` are dropped. Matches of a ``base`` rule are
    always reported; other matches are reported only when classified as live.
    """

    kind: str
    lead: str
    value: str
    shortest: int
    base: bool


# Prefixes of common vendor API tokens and JSON Web Tokens.
_VENDOR_PREFIXES = "gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ"

RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]+",
        shortest=6,
        base=True,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]+", shortest=20, base=True),
    SecretRule("hex", "", "[0-9a-f]{24,}", shortest=24, base=True),
    SecretRule("url", r"://[^\s/:@]+:", r"[^\s/@]+(?=@)", shortest=6, base=False),
    SecretRule(
        "bearer", r"Bearer\x20+", "[A-Za-z0-9+/_.~=-]+", shortest=16, base=False
    ),
    SecretRule(
        "private_key",
        r"PRIVATE KEY-----\s++",
        r"[\w+/=\s]++(?=-----END)",
        shortest=32,
        base=False,
    ),
    SecretRule(
        "vendor",
        r"(?<![\w-])",
        rf"(?:{_VENDOR_PREFIXES})[\w.-]*\w",
        shortest=20,
        base=False,
    ),
    SecretRule("opaque", r"(?<![\w+-])", r"[\w+-]{24,}=*", shortest=24, base=False),
)
SECRET_KINDS = tuple(rule.kind for rule in RULES)
BASE_SECRET_KINDS = tuple(rule.kind for rule in RULES if rule.base)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx|000000|123456"


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start, then rule.

    A finding has a ``kind``, the value's ``start``, ``end`` (code points, end exclusive) and
    ``sha256``, counts of the ``owners`` and ``repositories`` it appears in, and a ``verdict``:

    - ``example``: shared by at least ``example_owners`` owners, or by multiple owners across at
      least ``example_repositories`` repositories. A single-owner value is not an example, however
      often it is copied.
    - ``live``: not an example, and looks random.
    - ``placeholder``: neither of the above.

    ``match_start`` is the start of the full match, including a prefix such as ``password = "``.

    Null or empty text has no findings. Null owners count as one owner, and an owner's null
    repositories as one repository. Duplicate rows each get the same result; other columns are
    ignored.
    """
    provenance = struct(
        struct(owner).alias("owner"), struct(repository).alias("repository")
    )
    matches = _find_candidates(coalesce("text", lit(""))).alias("candidates")
    scanned = materialize(
        select_with_key(docs, provenance.alias("holder"), matches), "secret-candidates"
    )
    candidates = scanned.select(*DOC_KEY_COLUMNS, "holder", inline("candidates"))

    n_owners = col("owners")
    n_repositories = col("repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = struct(
        "kind",
        "start",
        "end",
        "sha256",
        "owners",
        "repositories",
        "verdict",
        "match_start",
    )
    sorted_findings = sort_array(
        collect_set(struct("start", "rule", finding.alias("finding")))
    )
    findings = (
        join_salted(candidates, _count_distinct_owners(candidates), ["sha256"], "inner")
        .withColumn("verdict", verdict)
        .filter(col("kind").isin(*BASE_SECRET_KINDS) | (col("verdict") == "live"))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return join_null_safe(
        scanned.select(*DOC_KEY_COLUMNS), findings, DOC_KEY_COLUMNS, "left"
    ).select("doc_id", coalesce("findings", array()).alias("findings"))


def _count_distinct_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value, in stages that each aggregate map-side."""
    return (
        candidates.select("sha256", "holder.*")
        .distinct()
        .groupBy("sha256", "owner")
        .agg(count("*").alias("repositories"))
        .groupBy("sha256")
        .agg(count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )


def _find_candidates(text: Column) -> Column:
    """Return the matches of all rules, excluding non-base matches contained in an earlier match."""

    def drop_nested_matches(matches: Column) -> Column:
        return evaluate_once(
            array_prepend(prefix_scan(matches["end"], greatest), 0),
            lambda prev_max_ends: F.filter(
                matches,
                lambda match, i: match.kind.isin(*BASE_SECRET_KINDS)
                | (match.end > prev_max_ends[i]),
            ),
        )

    matches = concat(
        *(_find_rule_matches(text, rule, index) for index, rule in enumerate(RULES))
    )
    return evaluate_once(sort_array(matches), drop_nested_matches)


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    # Spark cannot return the offsets of all matches, so derive them from match and gap lengths.
    pattern = f"{rule.lead}({rule.value})"

    def build_match(full_match: Column, value: Column) -> Column:
        return struct(full_match.alias("whole"), value.alias("value"))

    def build_candidate(match: Column, end: Column) -> Column:
        value = match["value"]
        return struct(
            (end - length(value)).alias("start"),
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            end.alias("end"),
            (end - length(match["whole"])).alias("match_start"),
            sha2(value, 256).alias("sha256"),
            _is_likely_real_secret(value, vouched_for=rule.kind != "opaque").alias(
                "looks_live"
            ),
        )

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(full_matches))
        end_deltas = zip_with(
            gaps, full_matches, lambda gap, match: length(gap) + length(match)
        )
        values = regexp_extract_all(text, lit(pattern), 1)
        matches = zip_with(full_matches, values, build_match)
        spans = zip_with(
            matches, prefix_scan(end_deltas, operator.add), build_candidate
        )
        valid_spans = F.filter(
            spans, lambda span: span.end - span.start >= rule.shortest
        )
        return when(size(full_matches) > 0, valid_spans).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _is_likely_real_secret(value: Column, vouched_for: bool) -> Column:
    """Check that a value has diverse characters, mixes character classes and is not a placeholder.

    Without a recognised prefix or context (``vouched_for``), the value needs more letter-to-digit
    transitions than a typical long identifier has.
    """
    n_distinct_chars = size(array_distinct(split(value, "")))
    has_diverse_chars = n_distinct_chars >= least(length(value) * 0.6, lit(10))
    if vouched_for:
        has_mixed_classes = value.rlike("[A-Za-z][^a-z_.-]|[0-9][A-Za-z]")
    else:
        has_mixed_classes = (
            size(regexp_extract_all(value, lit("[A-Za-z][0-9]"), 0)) >= 3
        )
    return has_diverse_chars & has_mixed_classes & ~value.rlike(_PLACEHOLDER_PATTERN)
