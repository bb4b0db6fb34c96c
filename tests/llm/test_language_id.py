"""Language identification tests. Languages, URLs and pages are synthetic; the languages only reuse real codes."""

import random

import pytest

from reelhouse.llm.language_id import identify_languages, train_text_model
from reelhouse.session import create_local_df
from tests.helpers import to_dicts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, numbered

SYLLABLES = {
    "en": "th ing er on wh",
    "de": "sch ung ei ü er",
    "fr": "eau oi é on que",
    "rare": "ξα λο μι",
}
PAGES_SCHEMA = "page_id string, url string, html string"


def generate_language_text(rng, language, length=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(length)
    )


def make_html(text, declared=None):
    return f"<html{f' lang={declared!r}' if declared else ''}><body><p>{text}</p></body></html>"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["en"] * 200 + ["de", "FR"] * 20 + ["rare"]
    rows = [
        {
            "doc_id": 99 + i,
            "text": generate_language_text(rng, language.lower()),
            "lang": language,
        }
        for i, language in enumerate(languages)
    ]
    return train_text_model(
        documents(spark, [*rows, *numbered(EDGE_CASE_TEXTS), rows[0]]),
        max_per_language=30,
    )


@pytest.fixture(scope="module")
def found(spark, model):
    rng = random.Random(2)
    host_languages = {
        "www.one.com": "en",
        "two.com": "en",
        "a.three.com": "fr",
        "b.three.com": "fr",
        "de.one.com": "de",
    }
    host_languages |= {f"site{i}.example": "de" for i in range(2)} | {
        f"site{i}.co.uk": "en" for i in range(4)
    }
    pages = {
        f"{language} {host} {i}": (
            f"https://{host}/{i}",
            make_html(generate_language_text(rng, language), language),
        )
        for host, language in host_languages.items()
        for i in range(20)
    }
    pages |= {
        "wrongly declared": (
            "http://two.com/",
            make_html(generate_language_text(rng, "fr"), "en"),
        ),
        "rare": ("http://two.com/", make_html(generate_language_text(rng, "rare"))),
        "hidden": (
            None,
            f"<script>{generate_language_text(rng, 'de')}</script><!-- {generate_language_text(rng, 'de')} -->{'&eacute;oieau ' * 5}",
        ),
        "declared": ("http://new.org/", make_html("", "FR-ca")),
        "declared in a meta tag": (
            "http://newer.org/",
            '<meta content="de" http-equiv="Content-Language">',
        ),
        "host": ("HTTP://user@DE.one.com:80/?x", make_html("123")),
        "domain": ("https://c.three.com/", None),
        "learned suffix": ("https://new.example/", ""),
        "country suffix": ("https://new.at/", make_html("", "zz")),
        "nothing": (None, None),
        **{
            f"odd {i}": (text, text)
            for i, text in enumerate(
                [*EDGE_CASE_TEXTS, "<script " * 9000, "<" * 70_000]
            )
        },
    }
    rows = [
        {"page_id": page_id, "url": url, "html": html}
        for page_id, (url, html) in pages.items()
    ]
    result = to_dicts(
        identify_languages(
            create_local_df(spark, [*rows, rows[0]], PAGES_SCHEMA), model
        )
    )
    assert len(result) == len(rows) + 1 and all(
        0.25 <= row["probability"] <= 1 for row in result
    )
    return {row["page_id"]: row for row in result}


def test_model_includes_all_labelled_languages(model):
    assert model.languages == ("de", "en", "fr", "rare")


def test_identifies_language_of_unseen_pages(found):
    assert all(
        row["language"] == row["text_language"] == page_id[:2]
        for page_id, row in found.items()
        if "." in page_id
    )


@pytest.mark.parametrize(
    "page, language, by_text",
    [
        ("wrongly declared", "fr", "fr"),
        ("rare", "rare", "rare"),
        ("hidden", "fr", "fr"),
        ("declared", "fr", None),
        ("declared in a meta tag", "de", None),
        ("host", "de", None),
        ("domain", "fr", None),
        ("learned suffix", "de", None),
        ("country suffix", "de", None),
        ("nothing", "en", None),
    ],
)
def test_each_signal_can_determine_language(found, page, language, by_text):
    assert (found[page]["language"], found[page]["text_language"]) == (
        language,
        by_text,
    )


def test_language_declared_by_every_page_is_downweighted(spark, model):
    rng = random.Random(3)
    texts = [
        (language, generate_language_text(rng, language))
        for language in ["en", "de"] * 20
    ] + [("de", "")]
    rows = [
        {
            "page_id": language,
            "url": f"http://{language}-site.com",
            "html": make_html(text, "en"),
        }
        for language, text in texts
    ]
    result = to_dicts(
        identify_languages(create_local_df(spark, rows, PAGES_SCHEMA), model)
    )
    assert all(row["language"] == row["page_id"] for row in result)


def test_empty_model_predicts_null_language(spark):
    pages_df = create_local_df(
        spark,
        [{"url": "http://one.com", "html": make_html("thing", "en")}],
        PAGES_SCHEMA,
    )
    (row,) = to_dicts(
        identify_languages(pages_df, train_text_model(documents(spark, [])))
    )
    assert (row["language"], row["probability"], row["declared_language"]) == (
        None,
        None,
        "en",
    )
