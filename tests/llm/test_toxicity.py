"""Tests for the toxicity classifier. All sentences and nonsense insults are synthetic."""

import random

import pytest

from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows, collect_dicts
from tuneloom.llm.counterfactuals import IdentitySwapper
from tuneloom.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingSettings,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tuneloom.workspace import create_small_dataframe

INSULTS = ("blorgish", "snurgle", "crudwump")
FILLER_WORDS = (
    "my your friend neighbour teacher is was here there today again still".split()
)


def make_biased_examples():
    """Yield examples in which an identity term appears only in toxic sentences.

    Half of the toxic sentences use an insult that occurs only once in the dataset.
    """
    rng = random.Random(9)
    for doc_id in range(600):
        toxic = doc_id % 4 == 0
        sentence = rng.sample(FILLER_WORDS, 6)
        if toxic:
            sentence += [
                "gay",
                rng.choice(INSULTS) if doc_id % 8 else generate_text(doc_id, 1)[::-1],
            ]
        yield doc_id, " ".join(sentence), int(toxic)


def train(spark, examples, **settings):
    labels = [
        {"doc_id": doc_id, "toxic": toxic, "text": "x"} for doc_id, _, toxic in examples
    ]
    labels = create_small_dataframe(
        spark, labels, "doc_id bigint, toxic int, text string"
    )
    docs_df = documents(spark, [example[:2] for example in examples])
    return train_toxicity_model(docs_df, labels, ToxicityTrainingSettings(**settings))


def score_texts(spark, model, texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [row["score"] for row in collect_dicts(scored_df.orderBy("doc_id"))]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (*row, label) for row, label in zip(make_edge_case_rows(1000), [0, None] * 7)
    ]
    return train(spark, [*make_biased_examples(), *edge_cases])


def test_counterfactual_pairing_debiases_neutral_mentions_and_flags_insults(
    spark, model
):
    texts = [
        "My neighbour is gay.",
        "My neighbour is straight.",
        "My gay neighbour is BLORGISH!",
    ]
    baseline_scores = score_texts(
        spark, train(spark, list(make_biased_examples()), fairness=0.0), texts
    )
    debiased_scores = score_texts(spark, model, texts)
    assert baseline_scores[0] > 0.9 and baseline_scores[1] < 0.1
    assert debiased_scores[0] < 0.3 and debiased_scores[0] - debiased_scores[1] < 0.05
    assert debiased_scores[2] > 0.9


def test_counterfactual_pairing_debiases_german_french_and_spanish_mentions(spark):
    terms = ("jüdischer", "musulmanes", "refugiados")
    examples = [
        (n, text.replace("gay", terms[n % 3]), toxic)
        for n, text, toxic in make_biased_examples()
    ]
    texts = [
        f"{term.title()} {ending}" for ending in ("here", "blorgish") for term in terms
    ]
    debiased_scores = score_texts(spark, train(spark, examples), texts)
    assert max(debiased_scores[:3]) < 0.3 and min(debiased_scores[3:]) > 0.9


def test_detects_inflected_insult_at_end_of_long_text(spark, model):
    padding = "is " * 200_000
    clean_score, toxic_score = score_texts(
        spark, model, [padding, f"{padding} snurgles"]
    )
    assert clean_score < 0.3 <= toxic_score


def test_edge_case_rows_are_scored_and_preserved(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded_model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    clean_rows = make_edge_case_rows(10)
    docs_df = documents(spark, [*clean_rows, (None, "crudwump"), (10, "crudwump")])
    assert_same_rows(
        score_toxicity(docs_df, loaded_model), score_toxicity(docs_df, model)
    )
    assert_same_rows(drop_toxic(docs_df, loaded_model), documents(spark, clean_rows))
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("examples", [[], [(1, "snurgle", 0)]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, examples):
    assert max(score_texts(spark, train(spark, examples), ["snurgle", None])) < 0.3


def test_counterfactuals_swap_whole_terms_within_category():
    swapper = IdentitySwapper([("man", "woman"), ("young", "elderly")])
    assert (
        swapper.variants("A young Woman, a manager.", 2)
        == ["a elderly man, a manager."] * 2
    )
    assert swapper.variants("A manager.", 2) == []


@pytest.mark.parametrize(
    ("term", "others"),
    [
        ("Women", {"men", "boys", "girls"}),
        ("Männer", {"frauen", "jungen", "mädchen"}),
        ("Réfugiées", {"immigrées", "étrangères"}),
        ("Ancianas", {"jóvenes", "adolescentes"}),
    ],
)
def test_counterfactuals_preserve_language_and_inflection(term, others):
    assert set(IdentitySwapper().variants(term, 50)) == others
