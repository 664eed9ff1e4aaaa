"""Tests for the Pitman-Yor model against unigram counts, exact posteriors and a sequential Gibbs sampler."""

import math
import re
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from duecourse.llm import queries
from duecourse.llm.parcels import MessageType
from duecourse.llm.perplexity import score_documents
from duecourse.llm.pitman_yor import PitmanYorModel, SamplerSettings, fit_pitman_yor
from duecourse.llm.seating import (
    sample_table_counts_approx,
    sample_table_counts,
    sample_table_counts_exact,
)
from tests.llm.corpus import documents, read_texts
from tests.support import assert_rows_equal

END_TOKEN = ""
SAMPLER = SamplerSettings(discount=0.6, strength=2.0, burn_in=3, samples=10)
VOCABULARY = [f"w{i}" for i in range(25)]


def reference_tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        ),
        END_TOKEN,
    ]


class ChineseRestaurant:
    """Reference Chinese restaurant process that tracks the size of every table."""

    def __init__(self, discount, strength, parent, rng):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.random = rng
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def opening(self, word):
        base_prob = (
            self.parent.probability(word) if self.parent else 1 / (len(VOCABULARY) + 2)
        )
        return (self.strength + self.discount * self.tables) * base_prob

    def probability(self, word):
        discounted_count = sum(self.sizes[word]) - self.discount * len(self.sizes[word])
        return (discounted_count + self.opening(word)) / (
            self.strength + self.customers
        )

    def enter(self, word):
        sizes = self.sizes[word]
        weights = [*(size - self.discount for size in sizes), self.opening(word)]
        (table,) = self.random.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.tables += 1
            if self.parent:
                self.parent.enter(word)
        sizes[table] += 1
        self.customers += 1

    def leave(self, word):
        sizes = self.sizes[word]
        (table,) = self.random.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.customers -= 1
        if not sizes[table]:
            del sizes[table]
            self.tables -= 1
            if self.parent:
                self.parent.leave(word)


def generate_markov_texts(rng, num_texts):
    """Generate texts in which each word is usually followed by one of the next few words in the vocabulary."""
    walks = [
        np.cumsum([int(rng.expovariate(0.3)) for _ in range(rng.randint(0, 25))])
        for _ in range(num_texts)
    ]
    return [
        " ".join(VOCABULARY[pos % len(VOCABULARY)] for pos in walk) for walk in walks
    ]


def extract_bigrams(text):
    return list(zip([END_TOKEN, *reference_tokenize(text)], reference_tokenize(text)))


TRAINING_TEXTS = generate_markov_texts(Random(16), 150)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    fit_pitman_yor(documents(spark, enumerate(TRAINING_TEXTS)), model_dir, SAMPLER)
    return PitmanYorModel.open(spark, model_dir)


def compute_scores(spark, texts, model, partitions=3):
    scores = dict(
        score_documents(documents(spark, enumerate(texts), partitions), model)[
            "doc_id", "score"
        ].collect()
    )
    return np.array([scores[doc_id] for doc_id in range(len(texts))])


def compute_parent_predictions(model):
    """Return each word's probability under the shared parent distribution, averaged over the saved samples."""
    records = np.concatenate(
        [SAMPLER.model_words.load(model.folder, shard) for shard in range(model.shards)]
    )
    discounted_counts = (
        records["seatings"]["customers"]
        - SAMPLER.parent_discount * records["seatings"]["parent_tables"]
    )
    counts_by_key = dict(zip(records["key"].tolist(), discounted_counts))
    uniform_mass = (
        SAMPLER.parent_strength
        + SAMPLER.parent_discount * np.array(model.parent_tables)
    ) / (model.words + 1)
    total = SAMPLER.parent_strength + np.array(model.parent_customers)
    return {
        word: np.mean(
            (counts_by_key.get(xxh64_intdigest(word.encode()), 0) + uniform_mass)
            / total
        )
        for word in [*VOCABULARY, END_TOKEN, "?"]
    }


def test_unigram_baseline_matches_reference_and_model_outperforms_it(
    spark, corpus_dir, generated_corpus
):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 5 == 1,
            reference_tokenize(text),
        )
        for doc_id, text in read_texts(corpus_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, held_out, tokens in rows:
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / total) for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
                base_score,
            )
        )
    scored = queries.language_model_scores(spark, corpus_dir).collect()
    assert_rows_equal([row[:6] for row in scored], expected)
    assert all(
        row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored
    )
    if corpus_dir == generated_corpus:
        assert (
            np.mean([row.score > row.base_score for row in scored if row.held_out])
            > 0.9
        )


def test_predictions_match_sequential_gibbs_sampler(spark, model):
    rng = Random(17)
    texts = [*generate_markov_texts(Random(18), 60), "w3 unseen w4"]
    parent = ChineseRestaurant(
        SAMPLER.parent_discount, SAMPLER.parent_strength, None, rng
    )
    contexts = defaultdict(
        lambda: ChineseRestaurant(SAMPLER.discount, SAMPLER.strength, parent, rng)
    )
    bigrams = [pair for text in TRAINING_TEXTS for pair in extract_bigrams(text)]
    samples = defaultdict(list)
    table_counts = []
    for sweep in range(60):
        for context, word in bigrams:
            if sweep:
                contexts[context].leave(word)
            contexts[context].enter(word)
        if sweep >= 30:
            table_counts.append(parent.customers)
            for context, word in {
                pair for text in texts for pair in extract_bigrams(text)
            }:
                samples[context, word].append(contexts[context].probability(word))
    expected = np.array(
        [
            sum(math.log10(np.mean(samples[pair])) for pair in extract_bigrams(text))
            for text in texts
        ]
    )
    actual = compute_scores(spark, texts, model)
    assert actual == pytest.approx(
        expected, rel=0.04
    ) and actual.sum() == pytest.approx(expected.sum(), rel=0.003)
    assert np.mean(model.parent_customers) == pytest.approx(
        np.mean(table_counts), rel=0.06
    )
    assert np.mean(table_counts) > 1.5 * len(set(bigrams))


def test_first_token_probabilities_sum_to_one(spark, model):
    # The model backs off fully after an unknown word, so comparing "w" with "? w" isolates P(w | start).
    words = [*VOCABULARY, "?"]
    p_word, p_after_unknown = (
        10 ** compute_scores(spark, [f"{prefix}{word}" for word in words], model)
        for prefix in ("", "? ")
    )
    p_empty, p_unknown, p_two_unknown = 10 ** compute_scores(
        spark, ["", "?", "? ?"], model
    )
    p_parent = compute_parent_predictions(model)
    p_unknown_first = p_unknown / p_parent[END_TOKEN]
    assert p_two_unknown / p_unknown == pytest.approx(p_parent["?"])
    p_first = [
        p_parent[word] * p_unknown_first * ratio
        for word, ratio in zip(words, p_word / p_after_unknown)
    ]
    assert sum(p_parent.values()) == pytest.approx(1) and p_empty + sum(
        p_first
    ) == pytest.approx(1)


def test_model_and_scores_are_independent_of_partitioning(spark, model, tmp_path):
    refit_model = fit_pitman_yor(
        documents(spark, enumerate(TRAINING_TEXTS), partitions=7),
        str(tmp_path),
        SAMPLER,
    )
    assert (
        compute_scores(spark, TRAINING_TEXTS, refit_model, partitions=25)
        == compute_scores(spark, TRAINING_TEXTS, model)
    ).all()


def test_table_counts_follow_exact_posterior():
    discount = 0.4
    new_table_weight = 1.7
    seatings = {(): 1.0}
    for _ in range(5):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[*sizes, 1] += weight * new_table_weight
            for table, size in enumerate(sizes):
                next_seatings[
                    *sizes[:table], size + 1, *sizes[table + 1 :]
                ] += weight * (size - discount)
        seatings = next_seatings
    expected = (
        np.bincount(list(map(len, seatings)), list(seatings.values()))
        / seatings.total()
    )
    samples = sample_table_counts(
        np.full(200_000, 5),
        np.full(200_000, new_table_weight),
        discount,
        np.random.default_rng(19),
    )
    assert np.bincount(samples) / len(samples) == pytest.approx(expected, abs=0.005)


@pytest.mark.parametrize("opening", [1e-9, 0.3, 20, 500, 1e4, 1e12])
def test_approximate_sampler_matches_exact_sampler_for_large_counts(opening):
    new_table_weights = np.full(4000, opening)
    rng = np.random.default_rng(20)
    exact = sample_table_counts_exact(1024, new_table_weights, 0.75, rng)
    approximate = sample_table_counts_approx(
        np.full(4000, 1024), new_table_weights, 0.75, rng
    )
    assert approximate.mean() == pytest.approx(exact.mean(), rel=0.03)
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.01)


def test_messages_of_any_size_are_read_in_sender_order():
    message_type = MessageType.of("sample", key="u8", weight="f4")
    recipients = np.repeat([0, 2, 5], [3, 1000, 1])
    keys = np.arange(1004, dtype=np.uint64) << 50
    batches = [
        message_type.send(9, recipients, keys, recipients),
        message_type.send(4, 2, keys[:2], [0.5, 1.5]),
        message_type.send(1, 0, [], []),
    ]
    inbox = pa.Table.from_batches(
        [*batches, MessageType.of("other", key="i4").send(0, 2, [7])]
    )
    assert inbox["to"].to_pylist() == [0, 2, 5, 2, 2]
    assert message_type.read(inbox).tolist() == [
        (0, 0.5),
        (1 << 50, 1.5),
        *zip(keys.tolist(), recipients.tolist()),
    ]
    assert message_type.senders(inbox).tolist() == [4] * 2 + [9] * 1004
