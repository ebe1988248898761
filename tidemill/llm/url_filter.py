"""URL filtering: host and path rules first, a trained classifier for every other URL.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted
on a small table of labelled URLs. Everything runs as DataFrame and ML-pipeline operations
inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.words import ascii_lower

# (host, path prefix, verdict). A rule fits its host and all subdomains; the longest wins.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Invented URLs that show what to keep out of a text corpus (advertising, gambling, adult
# pages, link farms) and what to keep. Reserved example domains only.
UNWANTED_URLS = """
casino-royal.example.org/bonus           win-casino.example.net/slots/play
online-casino.example.com/en/jackpot     free-bets.example.org/odds
bets-today.example.net/free/tips         poker-win.example.org/play/now
cheap-pills.example.org/buy              pills-online.example.net/order/cheap
cheap-watches.example.com/sale           buy-cheap-meds.example.org/pharmacy
spam-links.example.net/farm/12           link-farm.example.org/links/9
content-farm.example.com/post/1          seo-spam.example.org/backlinks
adult-video.example.net/xxx              adult-chat.example.org/live
xxx-adult.example.com/cams               hot-adult-x.example.net/free
ads-server.example.org/click             track-ads.example.net/banner/3
ads-click.example.com/track?id=4         pixel-track.example.org/ads
free-money.example.net/win/prize         win-prize.example.org/free/gift
fast-loans.example.com/cheap/credit      payday-loans.example.org/apply
free-spins.example.net/casino            best-bets.example.com/win
"""
WANTED_URLS = """
www.library.example.org/en/books/12      blog.gardening.example.net/en/2021/roses
history.example.org/de/artikel/77        news.example.com/fr/monde/303
docs.software.example.org/en/guide.html  m.recipes.example.net/es/sopa/18
www.university.example.org/physics/4     museum.example.com/en/gallery/901
blog.thoughts.example.org/en/515         weather.example.net/de/berlin/22
www.thermal.example.org/fr/640           theatre.example.net/en/plays/35
travel.example.org/es/madrid/711         m.therapy.example.org/en/88.html
astronomy.example.com/en/stars/5         www.station.example.net/en/264
blog.nation.example.org/es/978           motion.example.org/de/490
health.example.net/en/sleep/31           www.music.example.com/fr/jazz/57
forum.bicycles.example.org/en/thread/6   science.example.org/en/biology/419
m.language.example.net/de/252            tradition.example.com/en/853
blog.authors.example.org/en/777          www.anthology.example.net/en/148.html
cooking.example.org/fr/pain/414          education.example.net/en/maths/960
"""

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, the path from
    there to ``?``, ``#`` or the end.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return (ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def fitting_rule(host: Column, path: Column, rules=None) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    rules = sorted(RULES if rules is None else rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    found = [F.when(((host == name) | host.endswith("." + name)) & path.startswith(prefix),
                    F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict")))
             for name, prefix, verdict in rules]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def char_ngrams(text: Column) -> Column:
    """All character n-grams of the sizes in ``NGRAM_SIZES``, none for shorter texts."""
    def of_size(n: int) -> Column:
        starts = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - (n - 1))
                        ).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.substring(text, i, F.lit(n)))

    return F.concat(*map(of_size, NGRAM_SIZES))


def url_ngrams(host: Column, path: Column) -> Column:
    """N-grams of host and path, told apart by a mark before those of the path."""
    return F.concat(char_ngrams(F.concat(F.lit("."), host, F.lit("."))),
                    F.transform(char_ngrams(ascii_lower(path)),
                                lambda g: F.concat(F.lit("/"), g)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small training table: ``url, label`` with label 1 for unwanted URLs."""
    rows = [(f"https://{u}", label) for block, label in ((UNWANTED_URLS, 1.0), (WANTED_URLS, 0.0))
            for u in block.split()]
    return spark.createDataFrame(rows, "url string, label double")


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table of ``url, label`` (1: unwanted)."""
    grams = labelled.select("label", url_ngrams(*host_and_path(F.col("url"))).alias("grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
        LogisticRegression(maxIter=50, regParam=0.02, standardization=False,
                           fitIntercept=False),
    ]).fit(grams)


def judge_urls(pages: DataFrame, model: PipelineModel, rules=None, threshold: float = 0.5,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """A verdict for every row: the longest fitting rule's, else the classifier's.

    Null URLs and those without ``://`` have an empty host and path; no rule fits them and the
    classifier, which then sees no n-gram of a path, judges them like any other. Rows that
    repeat are judged each, other columns are ignored, an empty table gives an empty result.

    Returns ``page_id, host, path, rule, verdict, score`` (score: how likely unwanted).
    """
    host, path = host_and_path(F.col("url"))
    parts = (pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
             .select("page_id", host.alias("host"), path.alias("path")))
    scored = model.transform(parts.withColumn("grams", url_ngrams(F.col("host"), F.col("path"))))
    score = vector_to_array("probability")[1]
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return (scored.withColumn("found", rule).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(score > threshold, "block").otherwise("allow"))
        .alias("verdict"), score.alias("score")))
