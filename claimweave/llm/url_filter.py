"""Allowing or blocking URLs: by rules where one fits, else by a learned classifier.

The classifier is a logistic regression on hashed runs of three to five
characters of host and path, learned from a small table of labelled URLs.  A
starting table of made-up addresses is included; a site's own labelled URLs
can be added to it or take its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
_STEPS = 400
_RATE = 20.0
_DECAY = 1e-4
# Rules a crawl starts with; of those that fit a URL the longest decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
# Made-up addresses of gambling, pharmacy, adult, advertising, piracy and link-farm pages.
BLOCKED = """
www.casino-royal.example.org/en/slots  bigcasino.example.net/de/bonus  m.online-casino.example.com/fr/roulette
lucky-slots.example.org/es/jackpot  www.poker-win.example.com/en/tables  winbig.example.net/play/free-spins
blog.sports-bets.example.com/en/odds  bet-now.example.org/de/live  www.freebet.example.net/fr/football
m.betting-tips.example.com/es  www.cheap-meds.example.org/en/pills  pills-online.example.net/de/order
blog.viagra-shop.example.com/fr/buy  www.pharmacy-discount.example.org/en/no-prescription  m.diet-pills.example.com/es/offer
cheap-replica.example.net/de/watches  www.adult-video.example.com/en/watch  xxx-cams.example.net/de/live
hot-sex.example.org/fr/photos  m.porn-tube.example.com/es  blog.adult-chat.example.org/en/free
www.nude-x.example.net/de/gallery  escort-x.example.com/fr/city  ads-server.example.net/en/click
www.track-click.example.com/de/pixel  m.ad-track.example.org/fr/banner  popads.example.com/es/redirect
clicktracker.example.net/en/go  blog.banner-ads.example.com/de/show  www.free-download-crack.example.org/en/keygen
warez-hub.example.net/en/serial  m.torrent-free.example.com/fr/movies  cracked-games.example.org/de/full
www.spam-links.example.com/en/seo  link-farm.example.net/es/backlinks  blog.buy-followers.example.org/en/cheap
seo-spam.example.com/fr/links  www.farm-links.example.net/es/page  make-money-fast.example.com/en
payday-loans.example.org/en/instant  m.free-iphone-win.example.net/de/prize  crypto-double.example.com/fr/invest
"""
# Made-up addresses of news, reference, education, public, shop, forum and personal pages.
ALLOWED = """
daily-news.example.org/en/politics  morningpost.example.net/de/wirtschaft  www.journal.example.com/fr/culture
tribune.example.org/es/deportes  weather.example.net/en/forecast  blog.gardening.example.com/en/tomatoes
docs.library.example.org/en/reference  history.example.net/de/mittelalter  encyclopedia.example.com/fr/sciences
www.university.example.org/en/courses  physics.example.net/de/vorlesung  school.example.com/es/horario
cityhall.example.org/en/services  health-ministry.example.net/fr/vaccins  museum.example.com/de/ausstellung
bicycles.example.org/en/wheels  books.example.net/de/romane  m.furniture.example.com/fr/tables
recipes.example.org/es/sopas  travel.example.net/en/mountains  m.railway.example.com/de/fahrplan
linux.example.org/en/thread  photo-club.example.net/fr/paysages  www.chess.example.com/es/aperturas
blog.anna.example.org/en/2019  music-archive.example.net/de/noten  theatre.example.com/fr/programme
astronomy.example.org/en/planets  birds.example.net/es/aves  code.example.com/en/readme
www.bakery.example.org/de/brot  river-trust.example.net/en/reports  cinema.example.com/fr/films
hospital.example.org/es/contacto  farmers-union.example.net/en/harvest  translate.example.com/de/woerter
math-notes.example.org/en/algebra  insurance.example.net/de/kontakt  sailing.example.com/fr/ports
tennis.example.org/es/torneo  northern.example.net/en/4821  m.weston.example.com/de/77.html  thornton.example.org/fr/1205
blog.hollis.example.net/es/93  oakridge.example.com/en/6610  www.lindberg.example.org/de/318  marston.example.net/fr/54.html
m.everett.example.org/en/2087  station.example.com/es/749  whitman.example.net/de/1330  nation.example.org/en/902
"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host is the URL's or a domain above it, its path begins the URL's."""
    fitting = [F.when(F.concat(F.lit("."), host).endswith("." + rule.partition("/")[0])
                      & path.startswith("/" + rule.partition("/")[2]), F.lit(rule))
               for rule in sorted(rules, key=lambda r: (-len(r), r))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``(url, blocked)``: the included table of labelled URLs."""
    rows = [("https://" + url, blocked) for urls, blocked in ((BLOCKED, 1), (ALLOWED, 0)) for url in urls.split()]
    return spark.createDataFrame(rows, "url string, blocked int")


class Model(NamedTuple):
    """What each bucket adds to the log odds of blocking, and their base value."""

    weights: np.ndarray
    base: float


def url_features(host: str, path: str) -> np.ndarray:
    """Bucket numbers of the different runs of three to five characters of host and path."""
    parts = (("h", f".{host}/"), ("p", f"{path}/"))
    runs = {mark + part[i:i + size] for mark, part in parts for size in (3, 4, 5) for i in range(len(part) - size + 1)}
    hashes = [xxhash.xxh64_intdigest(run.encode("utf-8", "surrogatepass")) for run in runs]
    return np.unique(np.array(hashes, np.uint64) % np.uint64(BUCKETS)).astype(np.int64)


def _log_odds(features: list[np.ndarray], model: Model) -> np.ndarray:
    """Log odds of blocking; a URL's features count as one unit whatever their number."""
    return np.array([model.base + model.weights[f].sum() / max(len(f), 1) ** 0.5 for f in features])


def train(urls: list[tuple[str, str]], labels: list[int]) -> Model:
    """Logistic regression by gradient descent over all rows at once, weights drawn towards zero."""
    features, wanted = [url_features(*url) for url in urls], np.array(labels, float)
    sizes = np.array([len(f) for f in features])
    flat, row = np.concatenate(features), np.repeat(np.arange(len(urls)), sizes)
    share = np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)
    weights, base = np.zeros(BUCKETS), 0.0
    for _ in range(_STEPS):
        odds = base + np.bincount(row, weights[flat] * share, len(urls))
        error = (wanted - 1 / (1 + np.exp(-odds))) / len(urls)
        weights += _RATE * (np.bincount(flat, error[row] * share, BUCKETS) - _DECAY * weights)
        base += error.sum()
    return Model(weights, float(base))


def learn(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Fit the classifier to ``(url, blocked)`` rows, at most ``max_rows`` of them, the same ones each time.

    Rows with a null teach nothing and equal rows count as one.  Both labels
    must occur.
    """
    url = F.col("url")
    rows = (labelled.select(host_of(url).alias("host"), path_of(url).alias("path"), F.col("blocked").cast("int").alias("blocked"))
            .filter(url.isNotNull()).dropna().distinct()
            .orderBy(F.xxhash64("host", "path", "blocked"), "host", "path", "blocked").limit(max_rows).collect())
    if len({r["blocked"] for r in rows}) != 2:
        raise ValueError("labelled URLs must hold both blocked and allowed ones")
    return train([(r["host"], r["path"]) for r in rows], [r["blocked"] for r in rows])


def filter_urls(pages: DataFrame, model: Model, rules: dict[str, str] = RULES, id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)``, one row per row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or
    by ``score``, the classifier's probability that the URL is to be blocked.
    A null URL, or one without ``://``, has an empty host and path; the
    classifier judges it like any other.  Ids may be null or repeated; other
    columns are not read.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            scores = 1 / (1 + np.exp(-_log_odds([url_features(*url) for url in urls], model)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             ["page_id", "host", "path", "score"])

    url = F.col(url_col).cast("string")
    urls = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    kind = urls.schema["page_id"].dataType.simpleString()
    verdicts = [F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()]
    learned = F.when(F.col("score") >= THRESHOLD, "block").otherwise("allow")
    return (urls.mapInArrow(score, f"page_id {kind}, host string, path string, score double")
            .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", "rule", F.coalesce(*verdicts, learned).alias("verdict"), "score"))
