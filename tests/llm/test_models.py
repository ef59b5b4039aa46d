"""Held-out quality of the trained models, and the grammar on made-up sentences."""

import os

import pytest

from kinfold.llm import quality_model, toxicity
from kinfold.llm.tables import corpus_table


def accuracy(spark, scored, folder, label):
    rows = scored.where("held_out").join(corpus_table(spark, folder, "labels"), "doc_id").select("predicted", label).collect()
    return sum(r[0] == r[1] for r in rows) / len(rows), {r[0] for r in rows}


@pytest.mark.parametrize(("job", "label", "least"), [(quality_model.document_quality_scores, "quality", 0.97),
                                                     (toxicity.document_toxicity, "toxic", 0.97)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = os.path.join(data_dir, "sf0.1")
    scored = job(spark, folder)
    share, predicted = accuracy(spark, scored, folder, label)
    assert share >= least and predicted == {0, 1}


def test_clauses_decide_the_kind_of_a_match():
    lexicon, grammar = toxicity.Lexicon({"idiot"}, {"dumm"}), toxicity.Grammar()

    def kinds(text):
        return dict(grammar.matches(lexicon(t) for t in toxicity._TOKENS.findall(text)))

    assert kinds("What an idiot. Fine.") == {"plain": 1, "clauses": 1}
    assert kinds("you idiot") == {"aimed": 1, "clauses": 1}
    assert kinds("not an idiot") == {"negated": 1, "clauses": 1}
    assert kinds("they said idiot; dummerweise") == {"reported": 1, "plain": 1, "clauses": 2}
    assert kinds("you will be hurt; hurt") == {"threat": 1, "clauses": 1}
    assert kinds("I will make you hurt") == {"threat": 1, "clauses": 1}
    for threat in ("I will kill you", "We are going to hurt you.", "I will beat him", "I will kill and burn them"):
        assert kinds(threat) == {"threat": 1, "clauses": 1}
    assert kinds("I will not hurt you") == {"negated": 1, "clauses": 1}
    assert kinds("I will beat the eggs. You know. They kill time; will you") == {}


def test_odd_rows_are_scored(spark, docs):
    rows = docs([(1, None), (2, ""), (3, "idiot " * 50), (None, "fine words"), (3, "idiot " * 50)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.train_toxicity_grammar(rows, labels)
    scores = [r[1] for r in rows.select("doc_id", toxicity.toxicity_score("text", model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[2] == scores[4] > scores[0] == scores[1]
    assert toxicity.drop_toxic(rows, labels).columns == rows.columns
    assert quality_model.train_quality_model(rows, labels)["slope"] == 1.0
