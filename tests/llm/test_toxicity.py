import math
import zlib

import pytest

from playtally.llm.lexicon import Matcher
from playtally.llm.queries import toxicity_scores
from playtally.llm.toxicity import Lexicon, learn_lexicon
from playtally.operators.tables import create_metrics_table
from playtally.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

# The insults in this file and their obfuscated variants are synthetic test data.
TERMS = ["idiot", "loser*", "trash", "go away", "ass"]


def find_matched_terms(text: str) -> list[str]:
    matcher = Matcher(
        TERMS, exceptions=["trash can", "take out the trash", "losers bracket"]
    )
    return [
        TERMS[term_index] for term_index, _, _ in matcher.matches(matcher.fold(text))
    ]


@pytest.mark.parametrize(
    "text, terms",
    [
        ("You IDIOT, idiot!", ["idiot", "idiot"]),
        ("1d10t id!ot ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id​iot іdіοt", ["idiot"] * 6),
        ("l0$3rs and 1osers", ["loser*"] * 2),
        ("go\n  AWAY, tr@sh", ["go away", "trash"]),
        ("idiotic class closer 455", []),
        ("a trash can. Take out the tr4sh; the losers' bracket", []),
        ("trash trash can trash", ["trash", "trash"]),
        ("", []),
    ],
)
def test_matcher_finds_obfuscated_terms_and_skips_exceptions(text, terms):
    assert find_matched_terms(text) == terms


def test_score_matches_formula_for_every_row(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "idiot",
        "idiot",
        "trash can idiot trash",
        generate_text(1, 200_000) + " idiot" * 300,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[None] + [1] * len(texts))
    )
    lexicon = Lexicon({"idiot": 2.0, "trash": 0.5}, ["trash can"])
    raw_scores = [0] * len(EDGE_CASE_TEXTS) + [20, 20, 12.5, 600 / math.sqrt(2003)]
    scores = [score for (score,) in collect_rows(docs.select(lexicon.score()))]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(4 - raw_score)) for raw_score in raw_scores]
    )
    assert docs.limit(0).select(lexicon.score()).collect() == []


def test_learn_lexicon_finds_words_stems_and_exceptions(spark):
    toxic_terms = ["numbskull", "snivel", "snivelling", "sniveller", "rat", "rat"]
    toxic_texts = [
        f"{generate_text(i, 30)} {toxic_terms[i % 6]} {generate_text(-i, 30)}"
        for i in range(120)
    ]
    clean_texts = [
        generate_text(1000 + i, 60) + " pack rat" * (i < 8) for i in range(400)
    ]
    labels = [(i, int(i < 120)) for i in range(520)] + [
        (None, 1),
        (0, 1),
        (600, None),
        (9999, 1),
    ]
    docs = documents(spark, [*toxic_texts, *clean_texts, None], ids=[*range(520), 600])
    lexicon = learn_lexicon(
        with_conflicting_columns(docs),
        create_metrics_table(spark, labels, "doc_id long, toxic int"),
    )
    test_docs = documents(
        spark,
        [
            "what a NUMBSKU11",
            "he snivels",
            "you rat",
            "a pack rat",
            generate_text(7777, 60),
        ],
    )
    assert [
        score >= 0.5 for (score,) in collect_rows(test_docs.select(lexicon.score()))
    ] == [True, True, True, False, False]


def test_empty_training_data_yields_empty_lexicon(spark):
    assert (
        learn_lexicon(
            documents(spark, []),
            create_metrics_table(spark, [], "doc_id long, toxic int"),
        ).weights
        == {}
    )


def test_held_out_documents_are_classified_accurately(spark, large_crawl):
    scores = toxicity_scores(spark, large_crawl).toPandas()
    assert len(scores) == read_table(spark, large_crawl, "documents").count()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all()
    predictions_by_label = (
        scores[scores.held_out]
        .merge(read_table(spark, large_crawl, "labels").toPandas())
        .groupby("toxic")
        .predicted
    )
    assert (
        predictions_by_label.mean()[1] > 0.85 and predictions_by_label.mean()[0] < 0.01
    )
