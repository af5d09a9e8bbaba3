"""Hand-worked cases for the column expressions (inputs invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from leadfunnel.functions import rules, scalars, text, timing

CHANNEL_CASES = [
    ("utm_source=google&utm_medium=cpc&x=1", None, "google cpc", "Paid Search"),
    ("utm_source=www.LinkedIn.com&utm_medium=cpc&", None, "linkedin cpc", "Paid Social"),
    ("utm_source=google&utm_medium=cpc", None, "google", "other"),
    ("utm_source=newsletter&utm_medium=e-mail&", None, "newsletter e mail", "email"),
    ("utm_source=partner.co.uk&utm_medium=referral&", None, "partner referral", "referral"),
    ("utm_source=twitter&", None, "twitter direct", "social"),
    ("utm_source=adform&utm_medium=banner&", None, "adform banner", "display"),
    ("utm_source=flyer&utm_medium=print&", None, "flyer print", "print"),
    ("utm_source=phone&utm_medium=phone&", None, "phone", "phone"),
    ("", "https://search.example/", "direct", "direct"),
    (None, "https://x.example/?source=bing&medium=cpc&", "bing cpc", "Paid Search"),
    ("utm_source=feed", "https://x.example/?source=bing&", "direct", "direct"),
    ("", "", None, None),
]


def test_channel_attribution(spark):
    df = spark.createDataFrame([(q, r) for q, r, _, _ in CHANNEL_CASES], "q string, r string")
    q, r = text.blank_to_null(F.col("q")), text.blank_to_null(F.col("r"))
    src = text.clean_campaign_part(text.campaign_param(q, r, "source"))
    med = text.clean_campaign_part(text.campaign_param(q, r, "medium"))
    sm = text.source_medium(src, med)
    out = df.select(sm.alias("sm"), rules.classify_channel(sm).alias("ch")).collect()
    assert [(row.sm, row.ch) for row in out] == [(s, c) for _, _, s, c in CHANNEL_CASES]


TOPIC_CASES = [
    ("/blog/roi-guide", "Beginner guide", "Blog", "roi"),
    ("/lp_wp_buyer", None, "White Paper", "b2b buyer"),
    ("/lp_fs_Transformation", None, "Fact Sheet", "digital transformation"),
    ("/de/produkte/android", None, "Products", "roi"),
    ("/solutions/demo", None, "E-commerce/Solutions", "Other"),
    ("/es/recursos", "Beginner guide", "Resources", "beginners handbook"),
    ("/nl/", None, "Homepage", "Other"),
    ("/events/2021", None, "Events", "Other"),
    ("/careers/", None, "Recruitment", "Other"),
    ("/lp_webinar", None, "Webinar", "Other"),
    ("/industries/food", None, "Industries", "industry focus"),
    ("/klanten/", None, "Customers", "Other"),
    ("/lp_ty_demo", None, "Thank you Page", "Other"),
    ("/demo", None, "Demo", "Other"),
    ("/Blog", None, "Other", "Other"),
    ("/nl", None, "Other", "Other"),
    (None, None, None, "Other"),
]


def test_topic_and_content(spark):
    df = spark.createDataFrame([(u, v) for u, v, _, _ in TOPIC_CASES], "u string, v string")
    out = df.select(rules.classify_topic(F.col("u")).alias("t"),
                    rules.classify_content({"url": F.col("u"), "asset": F.col("v")}).alias("c")).collect()
    assert [(row.t, row.c) for row in out] == [(t, c) for _, _, t, c in TOPIC_CASES]


def test_recency_bucket_bounds(spark):
    vals = [0.0, 3.0, 3.5, 7.0, 30.0, 30.01, -1.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "d double")
    got = [r.b for r in df.select(timing.recency_bucket(F.col("d")).alias("b")).collect()]
    assert got == ["3days", "3days", "7days", "7days", "30days", "30daysplus", "30daysplus", None]


def test_fractional_days(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 4, 12))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(timing.fractional_days(F.col("a"), F.col("b")).alias("d")).first().d == 3.5


def test_employee_and_revenue_buckets(spark):
    emp = [0, 49, 50, 679999, 680000, -1, None]
    df = spark.createDataFrame([(v,) for v in emp], "e int")
    got = [r.b for r in df.select(scalars.employee_bucket(F.col("e")).alias("b")).collect()]
    assert got == ["0", "0", "50", "5000", None, None, None]
    rev = [4.99e9, 5e9, 1.19e11, 1.2e11, None]
    df = spark.createDataFrame([(v,) for v in rev], "r double")
    got = [r.b for r in df.select(scalars.revenue_bucket(F.col("r")).alias("b")).collect()]
    assert got == ["0", "5", "115", None, None]


def test_flags_and_levels(spark):
    df = spark.createDataFrame([(3,), (0,), (None,)], "c long")
    got = [r.f for r in df.select(scalars.flag_positive(F.col("c")).alias("f")).collect()]
    assert got == [1, 0, None]
    df = spark.createDataFrame([("Manager",), ("CEO",), (None,)], "s string")
    got = [r.o for r in df.select(scalars.level_order(F.col("s"), ["Entry Level", "Manager"]).alias("o")).collect()]
    assert got == [2, None, None]


def test_param_value_needs_trailing_ampersand(spark):
    df = spark.createDataFrame([("utm_source= blog &x",), ("utm_source=last",)], "q string")
    strict = text.param_value(F.col("q"), "utm_source=")
    loose = text.param_value(F.col("q"), "utm_source=", allow_last_param=True)
    rows = df.select(strict.alias("a"), loose.alias("b")).collect()
    assert [(r.a, r.b) for r in rows] == [("blog", "blog"), (None, "last")]
