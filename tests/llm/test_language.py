import pytest
from pyspark.sql import functions as F

from accountlens.llm.corpus import read_table
from accountlens.llm.jobs import page_languages
from accountlens.llm.language import UNDETERMINED, TextModel, identify_languages
from accountlens.sources.literals import create_small_dataframe

ENGLISH = (
    "the weather is fine and the children are playing in the garden with their friends"
)
GERMAN = (
    "das wetter ist schön und die kinder spielen mit ihren freunden draußen im garten"
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("en", ENGLISH),
        ("de", GERMAN),
        (None, "unlabelled"),
        ("en", None),
        ("de", ""),
    ] * 20
    return TextModel.fit(
        create_small_dataframe(spark, rows, "lang string, text string")
    )


def identified(spark, model, rows):
    pages = create_small_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    with_conflicting_cols = pages.withColumns(
        {name: F.lit("mine") for name in ("lang", "host", "vote", "prior")}
    )
    result = identify_languages(with_conflicting_cols, model).collect()
    assert len(result) == len(rows)
    return {row.page_id: row for row in result}


def test_identifies_held_out_document_languages_from_text_only(spark, sample):
    docs = read_table(spark, sample, "documents")
    held_out = docs.filter("doc_id % 4 = 0")
    pages = held_out.select(
        F.col("doc_id").alias("page_id"),
        F.lit("").alias("url"),
        F.col("text").alias("html"),
    )
    result = (
        identify_languages(pages, TextModel.fit(docs.filter("doc_id % 4 > 0")))
        .select("page_id", "lang")
        .collect()
    )
    expected = dict(held_out.select("doc_id", "lang").collect())
    assert sum(expected[page_id] == lang for page_id, lang in result) >= 0.98 * len(
        expected
    )


def test_page_languages_mostly_match_declared_languages(spark, sample):
    result = page_languages(spark, sample).collect()
    assert len(result) == read_table(spark, sample, "pages").count()
    assert sum(
        row.lang == row.text_lang == row.declared_lang for row in result
    ) >= 0.9 * len(result)


def test_each_signal_determines_language_when_others_are_missing(spark, model):
    # These URLs are synthetic test data.
    crawl = [
        (100 + n, f"http://site{n}.com/", f"<html lang=en><p>{ENGLISH}")
        for n in range(30)
    ]
    crawl += [
        (200 + n, f"https://www.zeitung.com/{n}", f"<html lang='de-AT'><p>{GERMAN}")
        for n in range(10)
    ]
    result = identified(
        spark,
        model,
        [
            *crawl,
            (1, "https://user@WWW.zeitung.com:8080/a", "<p>123</p>"),
            (2, "https://new.zeitung.com/", "<p>123</p>"),
            (3, "https://unknown.com/", "<p>123</p>"),
            (4, "https://unknown.de/", "<p>123</p>"),
            (5, "https://other.com/", '<meta content="de_DE" property="og:locale">'),
            (
                6,
                "http://site1.com/",
                f'<html lang="en"><p>{GERMAN.replace("ö", "&ouml;")}',
            ),
            (
                7,
                "http://site2.com/",
                f"<script>{GERMAN * 3}</script><!-- {GERMAN * 3} --><p>the children",
            ),
        ],
    )
    assert [result[page_id].lang for page_id in range(1, 8)] == [
        "de",
        "de",
        "en",
        "de",
        "de",
        "de",
        "en",
    ]
    assert result[1].confidence > result[2].confidence
    assert (result[1].host, result[1].text_lang, result[6].declared_lang) == (
        "www.zeitung.com",
        None,
        "en",
    )

    global_prior = (11 + 1) / (42 + 2)
    suffix_prior = (11 + 5 * global_prior) / (42 + 5)
    domain_prior = (10 + 5 * suffix_prior) / (10 + 5)
    assert result[2].probabilities["de"] == pytest.approx(domain_prior, abs=1e-3)
    assert result[1].probabilities["de"] == pytest.approx(
        (10 + 5 * domain_prior) / (10 + 5), abs=1e-3
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, "not an address", "<html lang=xx><script>" + "<" * 100_000),
        (3, "http://10.0.0.1/", f"<p>{GERMAN}</p>" * 30_000),
        (3, "http://10.0.0.1/", f"<p>{GERMAN}</p>" * 30_000),
    ]
    result = identified(spark, model, rows)
    assert {row.lang for row in result.values()} == {"de"}
    assert result[None].confidence == pytest.approx(0.75)
    assert identified(spark, model, [(1, None, None)])[1].lang == "de"
    assert identified(spark, model, []) == {}


def test_language_is_undetermined_without_training_data(spark):
    model = TextModel.fit(create_small_dataframe(spark, [], "lang string, text string"))
    assert (
        identified(spark, model, [(1, "http://a.de", GERMAN)])[1].lang == UNDETERMINED
    )
