"""Rule-based URL filtering using only DataFrame operations.

Each rule is compiled to a regex and indexed by one of the literal tokens that a matching URL must contain,
choosing the token found in the fewest URLs. Joining on token gives each URL a few candidate rules, and only their
regexes are evaluated. Rules are a regular DataFrame, so there can be millions. When they are too large to
broadcast, a Bloom filter of rule tokens drops irrelevant URL tokens before the shuffle.

Rules match against a URL's *address*: its host, path and query, without the scheme or fragment.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillguard.llm.tasks import column, passthrough_columns
from tillguard.operators.key_sets import KeySet
from tillguard.operators.keys import lookup_join
from tillguard.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate adult content, gambling, pharmacy spam, advertising or abuse.
BLOCKED_HOST_WORDS = """
    adult camgirls escort escorts hentai nsfw porn porno xxx
    bet bets betting casino casinos gambling jackpot poker roulette slots
    cialis pills steroids viagra payday replica
    ads adserver adservice adtrack banners popunder popups
    crackz keygen linkfarm malware phishing spam warez
""".split()
# Non-content pages: ads, account pages, checkouts, admin and API endpoints, and binary files.
BLOCKED_PATTERNS = """
    /adclick^ /adserver/ /banners/ /pagead/ /clickthrough^ /pixel.gif^ /redirect?*url= ^affiliate_id=
    /login^ /logout^ /signin^ /signup^ /password-reset^ /cart/ /checkout/ ^add-to-cart=
    /wp-admin/ /wp-login.php^ /wp-json/ /xmlrpc.php^ /cgi-bin/ ^replytocom= ^phpsessid= ^action=edit^
    .apk| .dmg| .exe| .iso| .msi| .torrent| .zip|
""".split()
# Allowlist for hosts where a blocked keyword is a false positive.
EXCEPTED_HOSTS = [
    "@@^adult^education^",
    "@@^adult^learning^",
    "@@^anti^spam^",
    "@@.edu|",
    "@@.gov|",
]

_TOKEN = "[a-z0-9]+"
_ANY_SUBDOMAIN = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"
_RESULTS = ("host", "path", "rule", "verdict", "pattern")


def build_site_rules(sites_df: DataFrame) -> DataFrame:
    """Build site rules from ``verdict``, ``host`` and ``path`` columns. They take priority over all pattern rules.

    A rule matches URLs on its host or any subdomain by case-sensitive path prefix. A null path is treated as
    empty, and rows missing a host or verdict are dropped.
    """
    host = _lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    name = F.concat(host, path)
    return sites_df.filter("host != '' AND verdict IS NOT NULL").select(
        _rule_struct(F.lit(2), name, F.col("verdict"), is_site=True),
        F.concat(
            F.lit(_ANY_SUBDOMAIN),
            _escape_regex(host),
            F.lit(r"(?![^/?])"),
            _escape_regex(path),
        ).alias("regex"),
        F.lit(False).alias("host_only"),
        _literal_tokens(F.concat(F.lit("/"), host, F.lit("/"), path, F.lit("*"))),
    )


def build_pattern_rules(patterns_df: DataFrame) -> DataFrame:
    """Build case-insensitive rules from ``pattern`` and ``host_only`` (match against the host only) columns.

    A pattern blocks a URL if it matches anywhere. ``*`` matches any text, and ``^`` matches one non-alphanumeric
    character, the start or the end. A leading ``||`` anchors to the start of the host or one of its labels, and a
    trailing ``|`` anchors to the end. An ``@@`` prefix makes it an allow rule, which overrides blocking patterns.
    """
    syntax_regex = r"(?s)\A(@@)?(\|\|)?(.*?)(\|)?\z"
    allow_prefix, label_anchor, body, end_anchor = (
        F.regexp_extract("pattern", syntax_regex, group) for group in range(1, 5)
    )

    def if_present(marker: Column, present: str, absent: str) -> Column:
        return F.when(marker != "", present).otherwise(absent)

    def translate_char(char: Column) -> Column:
        return (
            F.when(char == "*", ".*")
            .when(char == "^", _SEPARATOR)
            .otherwise(_escape_regex(char))
        )

    body_regex = F.array_join(F.transform(F.split(body, ""), translate_char), "")
    regex = F.concat(
        F.lit("(?is)"),
        if_present(label_anchor, _ANY_SUBDOMAIN, ""),
        body_regex,
        if_present(end_anchor, r"\z", ""),
    )
    return patterns_df.filter(body != "").select(
        _rule_struct(
            (allow_prefix != "").cast("int"),
            F.col("pattern"),
            if_present(allow_prefix, ALLOW, BLOCK),
            is_site=False,
        ),
        regex.alias("regex"),
        F.coalesce("host_only", F.lit(False)).alias("host_only"),
        _literal_tokens(
            F.concat(
                if_present(label_anchor, "/", "*"),
                body,
                if_present(end_anchor, "/", "*"),
            )
        ),
    )


def build_default_rules(
    spark: SparkSession, sites: Sequence[tuple[str, str, str]] = ()
) -> DataFrame:
    """Combine the built-in pattern rules with site rules given as (verdict, host, path) tuples."""
    host_patterns = [*(f"^{word}^" for word in BLOCKED_HOST_WORDS), *EXCEPTED_HOSTS]
    patterns = [
        (pattern, pattern in host_patterns)
        for pattern in (*host_patterns, *BLOCKED_PATTERNS)
    ]
    pattern_rules_df = build_pattern_rules(
        _literal_rows(spark, patterns, "pattern string, host_only boolean")
    )
    return pattern_rules_df.union(
        build_site_rules(
            _literal_rows(spark, sites, "verdict string, host string, path string")
        )
    )


def classify_urls(
    df: DataFrame, rules_df: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path`` and ``verdict``, plus the site ``rule`` or ``pattern`` that determined it.

    The host follows the first ``://`` and is lowercased; the path ends at any query or fragment. Both are empty
    if the URL is null or has no ``://``. Matching rules are ranked by priority, then by length, and blocking
    rules win ties. URLs with no match get the ``default`` verdict.

    Args:
        rules_df: any union of :func:`build_site_rules` and :func:`build_pattern_rules` outputs.
    """
    host, path, query = (
        F.regexp_extract(column(url), "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    address = F.coalesce(F.concat(_lower(host), path, query), F.lit(""))
    addresses_df = df.select(F.struct("*").alias("row"), address.alias("address"))
    host, path = (
        F.regexp_extract("address", r"\A([^/?]*)([^?]*)", group) for group in (1, 2)
    )

    # Add the empty token to every URL, as it is the join key for rules with no complete literal token.
    tokens = F.array_union(
        F.regexp_extract_all(_lower(F.col("address")), F.lit(_TOKEN), 0),
        F.array(F.lit("")),
    )
    url_tokens_df = addresses_df.select("address", F.explode(tokens).alias("token"))
    index_df = index_rules(rules_df, url_tokens_df)
    candidates_df = lookup_join(
        _prefilter_by_token(url_tokens_df, index_df), index_df, "token"
    )
    matches_df = candidates_df.filter(
        F.rlike(
            F.when(F.col("host_only"), host).otherwise(F.col("address")), F.col("regex")
        )
    )
    classified_df = lookup_join(
        addresses_df,
        matches_df.groupBy("address").agg(F.max("rule").alias("best")),
        "address",
        "left",
    )

    results = (
        host,
        path,
        F.when(F.col("best.is_site"), F.col("best.name")),
        F.coalesce("best.verdict", F.lit(default)),
        F.when(~F.col("best.is_site"), F.col("best.name")),
    )
    result_columns = (value.alias(name) for name, value in zip(_RESULTS, results))
    return classified_df.select(
        *passthrough_columns(df, _RESULTS, inside="row"), *result_columns
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token`` among the URLs, preferring the longest on ties.

    The index is materialized so Spark knows its size and only broadcasts it if it is within the session's threshold.
    """
    rule_tokens_df = (
        rules_df.withColumn("token", F.explode_outer("tokens"))
        .drop("tokens")
        .fillna({"token": ""})
    )
    counts_df = lookup_join(
        rule_tokens_df,
        _prefilter_by_token(url_tokens_df.select("token"), rule_tokens_df)
        .groupBy("token")
        .count(),
        "token",
        "left",
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index_df = counts_df.groupBy("rule", "regex", "host_only").agg(
        F.min_by("token", sort_key).alias("token")
    )
    return materialize(index_df, "rule-index")


def _prefilter_by_token(url_tokens_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Keep rows whose ``token`` appears in a rule, without shuffling them. A few false positives may remain."""
    return KeySet(rules_df.select("token").distinct(), ["token"]).candidates(
        url_tokens_df
    )


def _rule_struct(rank: Column, name: Column, verdict: Column, is_site: bool) -> Column:
    """Build a rule struct that sorts by precedence, so ``max`` selects the rule to apply."""
    fields = {
        "rank": rank,
        "size": F.length(name),
        "verdict": verdict,
        "name": name,
        "is_site": F.lit(is_site),
    }
    return F.struct(*(value.alias(field) for field, value in fields.items())).alias(
        "rule"
    )


def _literal_tokens(pattern: Column) -> Column:
    """Extract the tokens not adjacent to a wildcard, which any matching URL must contain as whole tokens."""
    return F.regexp_extract_all(
        _lower(pattern), F.lit(f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"), 0
    ).alias("tokens")


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"[\\.\[\]{}()*+?^$|]", r"\\$0")


def _lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _literal_rows(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Embed a few rows in the plan as a literal; ``createDataFrame`` would need Python workers to deserialize them."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
