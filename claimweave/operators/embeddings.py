"""Word embeddings: training, saving and loading models, document vectors,
synonym search, and checks of stored vectors.

A model's vectors are an ordinary table ``(word, vector)``; document vectors
and synonyms work on that table, so they scale with the cluster rather than
with the memory of one machine.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.operators import extraction as X
from claimweave.operators import neighbors as N
from claimweave.operators.weighting import term_frequencies

# Training defaults of Spark ML's Word2Vec, with a fixed seed.
WORD2VEC_DEFAULTS = dict(vectorSize=100, minCount=5, windowSize=5, maxIter=1, stepSize=0.025,
                         numPartitions=1, maxSentenceLength=1000, seed=42)

# Words a task trains on when the number of tasks follows the size of the corpus.
TRAINING_WORDS_PER_TASK = 1_000_000

MODEL_PREFIX = "w2v_"
MODEL_TIME_FORMAT = "%Y-%m-%d-%H.%M.%S"
MODEL_NAME_PATTERN = r"^w2v_(\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2})$"
DEFAULT_K = 5
EXPECTED_LENGTH = 100

# Word vectors are sent whole to every task while they hold at most this many numbers (256 MB);
# larger models are joined by word.
BROADCAST_NUMBERS = 1 << 25


def vocabulary_counts(sentences: DataFrame, tokens: str = "tokens", min_count: int = 5) -> DataFrame:
    """``(word, count)`` of tokens occurring at least ``min_count`` times: the
    words Word2Vec learns.  Counted inside each row first, then by word."""
    rows = term_frequencies(sentences.select(F.monotonically_increasing_id().alias("_doc"), tokens),
                            ["_doc"], tokens)
    counts = rows.groupBy(F.col("term").alias("word")).agg(F.sum("tf").alias("count"))
    return counts.filter(F.col("count") >= min_count)


def training_partitions(sentences: DataFrame, tokens: str = "tokens") -> int:
    """Tasks to train with: one for every ``TRAINING_WORDS_PER_TASK`` words, at least one."""
    words = sentences.agg(F.sum(F.greatest(F.size(tokens), F.lit(0)))).first()[0] or 0
    return max(1, -(-words // TRAINING_WORDS_PER_TASK))


def train_word_vectors(sentences: DataFrame, tokens: str = "tokens", **params) -> Word2VecModel:
    """Skip-gram Word2Vec on one sentence per row; fails if no word is frequent enough."""
    settings = {**WORD2VEC_DEFAULTS, **params}
    return Word2Vec(inputCol=tokens, outputCol="_vector", **settings).fit(sentences.select(tokens))


def model_name(now: dt.datetime | None = None) -> str:
    """``w2v_%Y-%m-%d-%H.%M.%S`` of the local time ``now``."""
    return MODEL_PREFIX + (now or dt.datetime.now()).strftime(MODEL_TIME_FORMAT)


def save_model(model: Word2VecModel, root: str, now: dt.datetime | None = None) -> str:
    """Save under ``root/w2v_<local time>``; an existing path is an error, never overwritten."""
    path = os.path.join(root, model_name(now))
    model.save(path)
    return path


def load_model(path: str) -> Word2VecModel:
    return Word2VecModel.load(path)


def model_vectors(model: Word2VecModel) -> DataFrame:
    """``(word, vector array<float>)`` of a model."""
    return model.getVectors().select("word", vector_to_array("vector", "float32").alias("vector"))


def document_vectors(docs: DataFrame, keys: list[str], vectors: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Average word vector per document, every document included.

    The sum of the vectors of all token occurrences found in ``vectors``,
    divided by the number of all tokens (unknown ones too); the zero vector
    when no token is known; a vector shorter than the longest counts as ending
    in zeros.  Tokens are counted within each document first,
    so a frequent word contributes one row per document.  Of a word that
    ``vectors`` holds more than once, one copy counts.  The per-document
    sum is one hash aggregation with a ``sum`` per dimension: fixed-width
    buffers, combined map-side before the shuffle.  Vectors that fit in every
    task come to the documents, whose words then stay together and leave one
    partial sum; joined by word they would leave one in almost every task.
    """
    dim, words = vectors.select(F.max(F.size("vector")), F.count(F.lit(1))).first()
    dim = dim or 0
    sized = docs.select(*keys, tokens, F.size(tokens).alias("_n"))
    counts = term_frequencies(sized, keys + ["_n"], tokens, keep_empty=True)
    table = (vectors.select(F.col("word").alias("term"), F.col("vector").cast("array<double>").alias("_v"))
             .dropDuplicates(["term"]))
    if words * dim <= BROADCAST_NUMBERS:
        table = F.broadcast(table)
    joined = counts.join(table, "term", "left")
    sums = [F.sum(F.coalesce(F.get("_v", F.lit(i)) * F.col("tf"), F.lit(0.0))).alias(f"_s{i}") for i in range(dim)]
    summed = joined.groupBy(*keys, "_n").agg(*sums) if dim else joined.select(*keys, "_n").distinct()
    mean = F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(dim)]).cast("array<double>")
    zero = F.array_repeat(F.lit(0.0), dim)
    return summed.select(*keys, F.when(F.col("_n") > 0, mean).otherwise(zero).alias("vector"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two double arrays; 0 when either is all zero."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda u, v: u * v), F.lit(0.0), lambda acc, t: acc + t)
    aa, bb = dot(a, a), dot(b, b)
    return F.when((aa == 0) | (bb == 0), F.lit(0.0)).otherwise(dot(a, b) / F.sqrt(aa * bb))


def latest_model(vectors: DataFrame) -> str | None:
    """Name of the latest model (names sort by save time)."""
    return vectors.agg(F.max("model_name")).first()[0]


def synonyms(vectors: DataFrame, word: str, k: int = DEFAULT_K, model: str | None = None) -> DataFrame:
    """The ``k`` words of a model nearest to ``word`` by cosine: ``(word, similarity)``.

    ``vectors`` is ``(model_name, word, vector)``; ``model`` defaults to the
    latest.  The word is looked up exactly as given; an unknown model or word
    raises.  A word that is stored more than once is listed once.  The one query vector is fetched and enters the plan as a literal,
    every other word is scored next to its data, and the top k is a bounded
    ``TakeOrderedAndProject``.
    """
    name = model or latest_model(vectors)
    own = vectors.filter(F.col("model_name") == F.lit(name))
    if own.limit(1).count() == 0:
        raise ValueError(f"unknown model {name!r}")
    found = own.filter(F.col("word") == F.lit(word)).select("vector").limit(1).collect()
    if not found:
        raise ValueError(f"word {word!r} not in model {name!r}")
    query = F.array(*[F.lit(float(x)) for x in found[0]["vector"]])
    scored = (own.filter(F.col("word") != F.lit(word)).dropDuplicates(["word"])
              .select("word", cosine(F.col("vector").cast("array<double>"), query).alias("similarity")))
    return scored.orderBy(F.desc("similarity"), F.asc("word")).limit(k)


def word_lookup(vectors: DataFrame) -> DataFrame:
    """``(model, word)`` of every stored word, once: the table requests are resolved against."""
    return vectors.select(F.col("model_name").alias("model"), "word").distinct()


def resolve_requests(requests: DataFrame, vectors: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Requests with their model and k, and why any cannot be answered.

    ``(request_id, model, word, k, reason)``; ``reason`` is null for an
    answerable request.  A null model means the latest; a null k means 5.
    Only names are joined here, never vectors, so a popular word costs no
    more than any other request.  A caller resolving many batches against the
    same vectors passes a kept :func:`word_lookup` as ``lookup``.
    """
    lookup = word_lookup(vectors) if lookup is None else lookup
    latest = lookup.agg(F.max("model")).scalar()
    models = lookup.select("model").distinct().withColumn("_known", F.lit(True))
    found = lookup.withColumn("_found", F.lit(True))
    r = requests.select("request_id", F.coalesce("model_name", latest).alias("model"), "word",
                        F.coalesce("k", F.lit(DEFAULT_K)).alias("k"))
    # One row per saved model.
    joined = r.join(F.broadcast(models), "model", "left").join(found, ["model", "word"], "left")
    reason = (F.when(F.col("word").isNull(), "null word")
              .when(F.col("_known").isNull(), "unknown model")
              .when(F.col("_found").isNull(), "unknown word")
              .when(F.col("k") <= 0, "k not positive"))
    return joined.select("request_id", "model", "word", "k", reason.alias("reason"))


def answer_requests(resolved: DataFrame, vectors: DataFrame, approximate: bool = False,
                    keep_queries: bool = True, **search) -> DataFrame:
    """``(request_id, rank, word, similarity)`` for the answerable requests.

    Repeated (model, word) pairs are searched once with the largest k asked
    for (a partial aggregation, so a popular word is no hot spot); each request
    then keeps its own first k answers.  The query vectors are kept for the
    several passes of the search unless ``keep_queries`` is false (a caller
    answering many small batches, which must not pile up cached tables).
    """
    ok = resolved.filter(F.col("reason").isNull())
    wanted = ok.groupBy(F.col("model").alias("part"), F.col("word").alias("qid")).agg(
        F.max("k").cast("int").alias("k"))
    table = vectors.select(F.col("model_name").alias("part"), F.col("word").alias("iid"),
                           F.col("vector").cast("array<double>").alias("ivec")).dropDuplicates(["part", "iid"])
    queries = wanted.join(table.withColumnRenamed("iid", "qid").withColumnRenamed("ivec", "qvec"),
                          ["part", "qid"])
    if keep_queries:
        queries = X.persisted(queries)
    # One row per saved model, so the vectors are not shuffled by model name.
    items = table.join(F.broadcast(wanted.select("part").distinct()), "part", "left_semi")
    search_fn = N.approx_neighbors if approximate else N.exact_neighbors
    found = search_fn(queries, items, **search)
    answers = found.select(F.col("part").alias("model"), F.col("qid").alias("word"), "rank",
                           F.col("iid").alias("synonym"), "similarity")
    return (ok.select("request_id", "model", "word", "k").join(answers, ["model", "word"])
            .filter(F.col("rank") <= F.col("k"))
            .select("request_id", F.col("rank").cast("int").alias("rank"),
                    F.col("synonym").alias("word"), "similarity"))


def unanswered(resolved: DataFrame) -> DataFrame:
    """``(request_id, reason)`` of requests that get no answer."""
    return resolved.filter(F.col("reason").isNotNull()).select("request_id", "reason")


def compare_latest_models(vectors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(word, old_synonyms, new_synonyms, n_shared)`` for the words of both latest models.

    The lists hold a word's ``k`` nearest other words in each model, nearest
    first; ``n_shared`` counts the words in both.  Similarities are compared
    to 9 decimals, ties go by word.  With fewer than two models there are no rows.
    """
    names = [r[0] for r in vectors.select("model_name").distinct().orderBy(F.desc("model_name")).limit(2).collect()]
    new, old = (names + [None, None])[:2]
    items = X.persisted(vectors.filter(F.col("model_name").isin(new, old)).dropDuplicates(["model_name", "word"])
                        .select(F.col("model_name").alias("part"), F.col("word").alias("iid"), F.col("vector").alias("ivec")))
    both = items.groupBy(F.col("iid").alias("qid")).agg(F.count(F.lit(1)).alias("n")).filter("n = 2").select("qid")
    queries = items.toDF("part", "qid", "qvec").join(both, "qid").withColumn("k", F.lit(k))
    found = N.exact_neighbors(queries, items, digits=9)

    def nearest(model: str | None) -> Column:
        own = F.when(F.col("part") == F.lit(model), F.struct("rank", "iid"))
        return F.transform(F.array_sort(F.collect_list(own)), lambda s: s["iid"])

    lists = found.groupBy("qid").agg(nearest(old).alias("old"), nearest(new).alias("new"))
    empty = F.array().cast("array<string>")
    return (both.join(lists, "qid", "left")
            .select(F.col("qid").alias("word"), F.coalesce("old", empty).alias("old_synonyms"),
                    F.coalesce("new", empty).alias("new_synonyms"))
            .withColumn("n_shared", F.size(F.array_intersect("old_synonyms", "new_synonyms"))))


def is_zero(vector: Column) -> Column:
    return F.forall(vector, lambda x: x == 0)


def model_inventory(vectors: DataFrame) -> DataFrame:
    """Per model: save time from its name, read as UTC, words, vector length, zero vectors, latest flag."""
    saved = F.try_to_timestamp(F.concat(F.regexp_extract("model_name", MODEL_NAME_PATTERN, 1), F.lit("Z")),
                               F.lit("yyyy-MM-dd-HH.mm.ssX"))
    per_model = vectors.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n_words"),
        F.max(F.size("vector")).cast("int").alias("vector_size"),
        F.sum(is_zero(F.col("vector")).cast("long")).alias("n_zero"))
    latest = Window.partitionBy()
    return per_model.select(
        "model_name",
        F.when(F.col("model_name").rlike(MODEL_NAME_PATTERN), saved).alias("saved_at"),
        "n_words", "vector_size", F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"),
        (F.col("model_name") == F.max("model_name").over(latest)).alias("is_latest"))


def vector_problems(vectors: DataFrame, expected_length: int = EXPECTED_LENGTH) -> DataFrame:
    """``(model_name, word, problem)`` for vectors that would break similarity search."""
    v = F.col("vector")
    non_finite = F.exists(v, lambda x: F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf"))))
    flags = vectors.groupBy("model_name", "word").agg(
        F.max((F.size(v) != expected_length).cast("int")).alias("length"),
        F.max(non_finite.cast("int")).alias("non_finite"),
        F.max(is_zero(v).cast("int")).alias("zero"),
        (F.count(F.lit(1)) > 1).cast("int").alias("repeated"))
    problems = F.array(*[F.when(F.col(p) == 1, F.lit(p)) for p in ("length", "non_finite", "zero", "repeated")])
    return (flags.select("model_name", "word", F.explode(problems).alias("problem"))
            .filter(F.col("problem").isNotNull()))
