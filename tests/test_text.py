"""Text cleaning and tokenizing on small rows built here, odd ones included."""

from pyspark.sql import functions as F

from claimweave.functions import text as T


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("t")).alias("r")).first()["r"]


def test_punctuation_is_deleted_not_replaced(spark):
    assert one(spark, T.strip_punctuation, "semi-rigid, (fixed).") == "semirigid fixed"
    # Non-ASCII punctuation is kept.
    assert one(spark, T.strip_punctuation, "«quoted» — dash") == "«quoted» — dash"
    assert one(spark, T.strip_punctuation, None) is None


def test_trim_keeps_inner_line_breaks(spark):
    assert one(spark, T.trim_whitespace, "　\t a\nb \r\n") == "a\nb"
    assert one(spark, T.trim_whitespace, "​a​") == "​a​"


def test_tokenize_keeps_empty_tokens(spark):
    assert one(spark, T.tokenize, "") == [""]
    assert one(spark, T.tokenize, "A  b\tC") == ["a", "", "b", "c"]
    # A no-break space does not split.
    assert one(spark, T.tokenize, "a b c") == ["a b", "c"]


def test_claim_tokens_treat_null_as_empty(spark):
    assert one(spark, T.claim_tokens, None) == [""]
    assert one(spark, T.claim_tokens, "  The pump.\n") == ["the", "pump"]


def test_words_are_tested_on_the_first_character_only(spark):
    tokens = ["h2o", "für", "3d", "été", "", "x"]
    got = one(spark, T.keep_words, tokens, "t array<string>")
    assert got == ["h2o", "für", "x"]


def test_stop_words_keep_order_and_repeats(spark):
    tokens = ["the", "valve", "The", "valve", "dont", "don't", "is"]
    got = one(spark, T.remove_stop_words, tokens, "t array<string>")
    assert got == ["valve", "valve", "dont"]


def test_stop_word_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert T.ENGLISH_STOP_WORDS == tuple(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(T.ENGLISH_STOP_WORDS) == 181


def test_word_tokens_pipeline(spark):
    got = one(spark, T.word_tokens, "  The pump. A valve is 3d-printed, über-light!  ")
    # "3dprinted" and "überlight" do not start with an ASCII letter.
    assert got == ["pump", "valve"]
