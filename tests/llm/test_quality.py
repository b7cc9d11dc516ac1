import numpy as np
import pytest

from meterlake.llm import jobs, word_vectors
from meterlake.llm.network import Network
from meterlake.llm.quality import QualityClassifier
from tests.feeds import collect_sorted
from tests.llm.corpus import make_input_df, random_text, random_words, write_corpus


def labelled_corpus(count: int) -> tuple[list[tuple], list[tuple]]:
    """Build documents and labels: prose (1) for even IDs and uppercase noise (0) for odd IDs."""
    texts = [
        random_text(80, n) if n % 2 == 0 else "!! ".join(random_words(80, n)).upper()
        for n in range(count)
    ]
    return list(enumerate(texts)), [(n, 1 - n % 2) for n in range(count)]


def test_classifies_held_out_sample_documents_accurately(spark, data_dir):
    source = str(data_dir / "sf0.01")
    scores_df = jobs.quality_scores(spark, source)
    eval_pdf = scores_df.join(
        jobs.read_table("labels", spark, source), "doc_id"
    ).toPandas()
    eval_pdf = eval_pdf[eval_pdf.held_out]
    assert eval_pdf.quality.nunique() == 2
    assert (eval_pdf.predicted == eval_pdf.quality).mean() >= 0.97
    assert ((eval_pdf.score - eval_pdf.quality) ** 2).mean() <= 0.02


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    documents, labels = labelled_corpus(60)
    scores = collect_sorted(
        jobs.quality_scores(
            spark, write_corpus(tmp_path, documents=documents, labels=labels)
        )
    )
    flipped_labels = [(n, 1 - label if scores[n][1] else label) for n, label in labels]
    rescored_df = jobs.quality_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=flipped_labels)
    )
    assert flipped_labels != labels
    assert collect_sorted(rescored_df) == scores


def test_ignores_invalid_labels_and_scores_edge_case_texts(spark):
    rows, labels = labelled_corpus(200)
    rows += [
        (0, rows[0][1]),
        (300, None),
        (301, ""),
        (302, random_text(200_000, 1)),
        (None, "no id"),
    ]
    labels += [(0, 1), (None, 1), (300, None), (301, 7), (302, 0), (302, 1), (999, 0)]
    documents_df = make_input_df(spark, "documents", rows)
    classifier = QualityClassifier.fit(
        documents_df, make_input_df(spark, "labels", labels), max_examples=100
    )

    scores = collect_sorted(documents_df.select("doc_id", classifier.score("text")))
    scores_by_id = dict(scores)
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores_by_id[300] == pytest.approx(scores_by_id[301])
    assert all((scores_by_id[n] > 0.5) == (n % 2 == 0) for n in range(200))


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"a hungry {pet} eats fish" for pet in ("cat", "dog")] + [
        "my red car needs fuel"
    ]
    vectors = word_vectors.learn_word_vectors(
        make_input_df(spark, "documents", list(enumerate(texts)))
    )
    cat, dog, car = vectors[word_vectors.word_slots(b"cat dog car")]
    assert cat @ dog > cat @ car + 0.25


def test_network_learns_nonlinear_boundary_and_label_noise_rate():
    rng = np.random.default_rng(1)
    features = rng.choice([-1.0, 1.0], size=(6000, 2)) + rng.normal(
        0, 0.1, size=(6000, 2)
    )
    true_labels = features[:, 0] * features[:, 1] > 0
    noisy_labels = (true_labels ^ (rng.random(6000) < 0.2)).astype(int)
    probabilities = Network.fit(features[:5000], noisy_labels[:5000]).probabilities(
        features[5000:]
    )
    assert np.abs(probabilities - np.where(true_labels[5000:], 0.8, 0.2)).mean() < 0.05


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1], 0.75), ([0, 0, 0], 0.2)])
def test_empty_or_single_class_training_set_gives_constant_score(labels, score):
    network = Network.fit(np.ones((len(labels), 3)), np.array(labels))
    assert network.probabilities(np.eye(3)) == pytest.approx([score] * 3)
