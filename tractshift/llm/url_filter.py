"""Allow and block rules for page addresses, looked up by their rarest word.

A rule is either a site, ``host/path``, or a pattern that begins with ``*``, in which ``*``
stands for any characters.  Each rule is filed under that of its literal words which the
addresses use least.  An address fetches the rules filed under its own words, and only
their regular expressions run.  Pages are judged in one projection, without a join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractshift.session import materialize

ALLOW, BLOCK = "allow", "block"

SITE_RULES = (("com/", ALLOW), ("example.com/en/", BLOCK), ("www.example.com/en/", ALLOW), ("net/es/", BLOCK), ("net/fr/", BLOCK))
#: Hosts that advertise, and pages that hold forms, listings or private areas rather than text.
PATTERN_RULES = tuple((rule, BLOCK) for rule in (
    "*.ads-*", "*.adult-*", "*.casino-*", "*.spam-*", "*-bets.*", "*-pills.*",
    "*/login/*", "*/signup/*", "*/cart/*", "*/checkout/*", "*/wp-admin/*", "*/calendar/*", "*?sessionid=*", "*&sessionid=*"))

#: The list is held in every executor's memory, at some 200 bytes a rule.
MOST_RULES = 1_000_000
_INDEXED = "array<array<struct<word:string,rule:string,pattern:string,verdict:string,site:boolean>>>"


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_words(rule: Column) -> Column:
    """The whole words that every address fitting a rule has."""
    text = F.regexp_replace(rule, r"[0-9A-Za-z]*\*[0-9A-Za-z]*", " * ")
    # The path of a site rule may go on within its last word.
    open_end = ~F.startswith(rule, F.lit("*")) & F.contains(rule, F.lit("/"))
    text = F.when(open_end, F.regexp_replace(text, "[0-9A-Za-z]+$", "")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("([0-9a-z]+)"), 1))


def rule_pattern(rule: Column) -> Column:
    """A regular expression over ``.host/path``, or ``.host/path?query`` for a pattern."""
    literal = F.regexp_replace(rule, "([^0-9A-Za-z/_])", r"\\$1")
    return F.when(F.startswith(rule, F.lit("*")), F.concat(F.lit("(?s)^"), F.replace(literal, F.lit(r"\*"), F.lit(".*")))
                  ).otherwise(F.concat(F.lit(r"^[^/?]*\."), literal))


def _words(address: Column) -> Column:
    return F.array_distinct(F.split(F.lower(address), "[^0-9a-z]+"))


def _shelf(word: Column, shelves: int) -> Column:
    return (F.crc32(word) % shelves).cast("int")


def index_rules(rules: DataFrame, addresses: DataFrame, shelves: int) -> DataFrame:
    """One row: ``shelves`` lists of rules, each rule filed by its word that is rarest in ``addresses``."""
    words = rules.select("rule", F.explode(rule_words(F.col("rule"))).alias("word"))
    used = (addresses.select(F.explode(_words(F.col("address"))).alias("word"))
            .join(F.broadcast(words.select("word").distinct()), "word", "left_semi").groupBy("word").count())
    rarest = (words.join(used, "word", "left").groupBy("rule")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word"))["word"].alias("word")))
    filed = (rules.join(rarest, "rule", "left").withColumn("word", F.coalesce("word", F.lit("")))
             .groupBy(_shelf(F.col("word"), shelves).cast("long").alias("id"))
             .agg(F.collect_list(F.struct("word", "rule", rule_pattern(F.col("rule")).alias("pattern"), "verdict",
                                          (~F.startswith("rule", F.lit("*"))).alias("site"))).alias("rules")))
    every = rules.sparkSession.range(shelves).join(filed, "id", "left").select("id", F.coalesce("rules", F.array()).alias("rules"))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "rules"))), lambda s: s["rules"]).cast(_INDEXED).alias("index"))


def filter_urls(pages: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Judge the url of each row of ``pages`` by ``rules`` (rule, verdict), or by this module's own.

    A site rule fits its host and all subdomains where the path begins with the rule's; the
    longest one that fits decides.  Where none does, the longest pattern that fits the
    whole address decides, and without one the page is allowed.  Returns page_id, host,
    path, rule (the deciding site rule or null), pattern (the deciding pattern or null) and
    verdict, ``allow`` or ``block``.  A url that is null or has no ``://`` has an empty host
    and path and is allowed.  Repeated rows are judged alike.  Null and empty rules are left
    out, and of a rule with two verdicts, ``block`` holds.
    """
    after = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    rows = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                        F.coalesce(F.concat(F.lit("."), host(F.col("url")), after), F.lit("")).alias("address"))
    if rules is None:
        rules = pages.sparkSession.createDataFrame([*SITE_RULES, *PATTERN_RULES], "rule string, verdict string")
    rules = rules.where("rule != ''").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    number = rules.count()
    if number > MOST_RULES:
        raise ValueError(f"{number} rules are more than the {MOST_RULES} that executors can hold")
    shelves = 1 << max(4, number.bit_length())
    index = materialize(index_rules(rules, rows, shelves), "url_rules").scalar()

    fetched = F.flatten(F.transform(F.array_union(_words(F.col("address")), F.array(F.lit(""))),
                                    lambda word: F.filter(F.get("index", _shelf(word, shelves)), lambda r: r["word"] == word)))
    page = F.concat(F.lit("."), F.col("host"), F.col("path"))
    fits = F.filter(fetched, lambda r: F.rlike(F.when(r["site"], page).otherwise(F.col("address")), r["pattern"]))
    rows = rows.withColumn("index", index).withColumn("fits", fits)

    def longest(site: bool) -> Column:
        some = F.filter("fits", lambda r: r["site"] == F.lit(site))
        return F.array_max(F.transform(some, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["rule"].alias("rule"), r["verdict"].alias("verdict"))))

    rows = rows.withColumns({"of_site": longest(True), "of_pattern": longest(False)})
    return rows.select("page_id", "host", "path", F.col("of_site.rule").alias("rule"),
                       F.when(F.col("of_site").isNull(), F.col("of_pattern.rule")).alias("pattern"),
                       F.coalesce("of_site.verdict", "of_pattern.verdict", F.lit(ALLOW)).alias("verdict"))
