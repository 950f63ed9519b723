import pytest

from lakeside.plans import reference_sql, reviews

from .compare import assert_same_rows

REVIEW_JOBS = ["clean_reviews", "word_counts", "tfidf_top_terms", "duplicate_review_bodies",
               "product_rating_summary"]


@pytest.mark.parametrize("name", REVIEW_JOBS)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(reviews, name)(spark, sf001), reference_sql(name), sf001)


@pytest.mark.parametrize("name", REVIEW_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(reviews, name)(spark, odd), reference_sql(name), odd)


def test_words_split_on_punctuation_and_fold_case(spark):
    from lakeside.functions.text import words
    # Made-up text for the test.
    df = spark.createDataFrame([("Größe, GRÖSSE!\tÉté-été 42x\n",)], "t string")
    assert df.select(words("t")).first()[0] == ["größe", "grösse", "été", "été", "42x"]
