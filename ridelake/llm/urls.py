"""URL filtering: rules indexed by their rarest literal token, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.components import stored
from ridelake.sources.tables import read_table

#: (verdict, host/path): a rule fits its host, all subdomains, and paths that begin with its path.
RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]

#: Folders of pages that hold no prose: accounts, shops, searches, feeds and programs.
FOLDERS = """account admin basket calendar captcha cart cgi-bin checkout dashboard feed forgot-password login logout my-account oauth order
password register rss search settings share signin signout signup sitemap subscribe unsubscribe upload uploads wishlist wp-admin
wp-content wp-includes wp-json""".split()

#: Files that hold no prose, by the end of their name.
FILES = "apk avi bmp css csv dmg exe gif gz ico iso jpeg jpg js json mov mp3 mp4 mpeg png rar rss svg tar tif tiff ttf wav webm webp woff xls xlsx xml zip".split()

#: For addresses that no rule fits, with ``*`` for any characters and ``|`` for the end.
PATTERNS = [*[("block", f"*/{name}/") for name in FOLDERS], *[("block", f"*.{name}|") for name in FILES]]

#: Rules up to which every task gets the whole index; each takes about 200 bytes.
SHARED_RULES = 50_000

CAPITALS = "".join(map(chr, range(65, 91)))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str]], patterns: Sequence[tuple[str, str]]) -> DataFrame:
    """(rule, verdict, listed, regex, token): a row for each token that every fitting address holds whole.

    A rule without such a token has the empty one, which every address has.  In a rule ``*``
    stands for any characters and a closing ``|`` for the end of the address.
    """
    rows = [(text, verdict, True) for verdict, text in rules] + [(text, verdict, False) for verdict, text in patterns]
    table = spark.createDataFrame(rows, "rule string, verdict string, listed boolean")
    literal = F.regexp_replace(F.regexp_replace("rule", r"([\p{Punct}&&[^*]])", r"\\$1"), r"\\\|$", r"\$")
    whole = F.regexp_extract_all("rule", F.lit(r"(?<![*0-9A-Za-z])[0-9A-Za-z]+(?=[^*0-9A-Za-z])"), F.lit(0))
    return table.select("*", F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), F.replace(literal, F.lit("*"), F.lit(".*"))).alias("regex"),
                        F.explode(F.when(F.size(whole) > 0, whole).otherwise(F.array(F.lit("")))).alias("token"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], patterns: Sequence[tuple[str, str]] = (),
               default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to rows with a column ``url``.

    The longest rule that fits decides, and of equally long ones that with the longer host.
    Where none fits, ``rule`` is null and the longest fitting pattern decides, else
    ``default``.  A URL that is null or has no ``://`` has an empty host and path.  Columns
    of the new names are replaced; all rows stay, repeated ones too.

    Each distinct address is judged once.  A rule is filed under the token that the fewest
    addresses hold; addresses fetch the rules filed under their own tokens, and only those
    run their regular expressions.  Up to ``SHARED_RULES`` rules are sent to every task, so the
    tokens of addresses stay where they are; more are joined with them.
    """
    whole = F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), "://([^?#]*)", 1)
    host, path = (lambda a: F.regexp_extract(a, "^[^/]*", 0)), (lambda a: F.regexp_replace(a, "^[^/]*", ""))
    address = F.concat(F.translate(host(whole), CAPITALS, CAPITALS.lower()), path(whole))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), address.alias("address"))

    addresses = stored(rows.select("address").distinct(), "addresses")
    tokens = F.array_distinct(F.concat(F.regexp_extract_all("address", F.lit("[0-9A-Za-z]+"), F.lit(0)), F.array(F.lit(""))))
    words = addresses.select("address", F.explode(tokens).alias("token"))
    table = rule_table(pages.sparkSession, rules, patterns)
    shared = F.broadcast if len(rules) + len(patterns) <= SHARED_RULES else (lambda df: df)
    frequency = words.join(shared(table.select("token").distinct()), "token").groupBy("token").count()
    index = (table.join(frequency, "token", "left").groupBy("rule", "verdict", "listed", "regex")
             .agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token")).getField("token").alias("token")))
    rank = F.struct("listed", F.length("rule"), F.instr("rule", "/"), "rule", "verdict")
    judged = stored(words.join(shared(index), "token").filter(F.rlike("address", F.col("regex")))
                    .groupBy("address").agg(F.max(rank).alias("best")), "verdicts")

    found = rows.join(judged.withColumnRenamed("address", "_address"), F.col("address") == F.col("_address"), "left")
    return found.select(*[F.col("row").getField(c).alias(c) for c in kept], host("address").alias("host"), path("address").alias("path"),
                        F.when(F.col("best.listed"), F.col("best.rule")).alias("rule"),
                        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address may be used, and the rule that says so."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), RULES, PATTERNS).drop("url")
