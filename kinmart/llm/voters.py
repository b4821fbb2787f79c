"""Lexicon- and regex-based voters (labelling functions) that produce noisy toxicity labels."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinmart.llm.arrays import run_start_mask, segment_ids
from kinmart.llm.batches import (
    iter_chunks,
    flatten_to_bytes,
    list_column,
    struct_column,
)
from kinmart.llm.frames import saved
from kinmart.llm.label_model import ABSTAIN, NEGATIVE, POSITIVE
from kinmart.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, tokenize

# A term is either a word or a stem: a prefix of one of these lengths followed by "*".
STEM_LENGTHS = (4, 6)
# Feature hashing bounds the model size regardless of term length or count. Stems get the odd feature ids.
NUM_FEATURES = 1 << 25
EVIDENCE_SCHEMA = "n_words long, hits array<long>, terms array<int>, counts array<int>"
# Minimum log odds ratios for a mined term to enter the loose, medium and strict lexicons.
_MINING_THRESHOLDS = (3.0, 3.75, 4.5)
_MIN_LOG_ODDS = 1.5
_MIN_TOXIC_OCCURRENCES = 3
_NO_STEM = -1
_RATE_GRID = np.append(0, np.geomspace(1e-4, 0.2, 40))


@dataclass(frozen=True)
class Voter:
    """A labelling function that matches hashed ``terms`` or a regex ``pattern``.

    It votes toxic on text with at least ``min_hits`` hits and at least ``min_rate`` hits per word. A ``broad`` voter
    is meant to cover all toxic language, so it votes non-toxic on text with no hits. In all other cases the voter
    abstains. Patterns use RE2 syntax and are matched against lowercased text.
    """

    name: str
    terms: frozenset[int] = frozenset()
    pattern: str | None = None
    broad: bool = False
    min_hits: int = 1
    min_rate: float = 0.0

    def vote(self, hits: Column, n_words: Column) -> Column:
        """Return the vote for a text given its hit and word counts."""
        is_toxic = (hits >= self.min_hits) & (hits >= self.min_rate * n_words)
        return (
            F.when(is_toxic, POSITIVE)
            .when((hits == 0) & F.lit(self.broad), NEGATIVE)
            .otherwise(ABSTAIN)
        )

    def calibrated(
        self, hits: np.ndarray, n_words: np.ndarray, toxic: np.ndarray
    ) -> "Voter":
        """Return this voter with the thresholds that maximise F1 on labelled texts. Ties go to the middle candidate."""
        grid = [
            (min_hits, float(min_rate))
            for min_rate in _RATE_GRID
            for min_hits in (1, 2)
        ]
        predictions = (
            (hits >= min_hits) & (hits >= min_rate * n_words)
            for min_hits, min_rate in grid
        )
        scores = np.array(
            [
                (pred & toxic).sum() / max(pred.sum() + toxic.sum(), 1)
                for pred in predictions
            ]
        )
        best_indices = np.flatnonzero(scores == scores.max())
        min_hits, min_rate = grid[best_indices[len(best_indices) // 2]]
        return (
            replace(self, min_hits=min_hits, min_rate=min_rate)
            if scores.max()
            else self
        )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash each term to its feature id."""
    data, offsets = flatten_to_bytes(terms)
    hashes = TokenizedTexts(data, np.diff(offsets), np.array([len(terms)])).hashes()
    return 2 * (hashes % (NUM_FEATURES // 2)).astype(np.int32) + (
        data[offsets[1:] - 1] == ord("*")
    )


def build_lexicon_voter(name: str, terms: str) -> Voter:
    """Build a voter from space-separated lowercase terms."""
    return Voter(name, frozenset(hash_terms(pa.array(terms.split())).tolist()))


# Common abusive language in English. Other languages and corpus-specific terms are mined from labelled documents.
BUILT_IN_VOTERS = (
    build_lexicon_voter(
        "insults",
        "idiot idiots moron morons imbecile cretin fool loser losers jerk clown dimwit halfwit freak",
    ),
    build_lexicon_voter(
        "contempt",
        "stupid dumb idiotic moronic pathetic worthless brainless disgusting despicable vile ugly",
    ),
    build_lexicon_voter(
        "dehumanising",
        "scum scumbag trash garbage filth vermin parasite parasites subhuman degenerate",
    ),
    build_lexicon_voter(
        "profanity",
        "fuck* shit* bullshit asshole assholes bitch bitches bastard bastards dickhead wanker",
    ),
    Voter(
        "accusation",
        pattern=r"\byou(?:'re| are) (?:such |just |nothing but )(?:an? )?\w+|\byou (?:suck|stink)\b",
    ),
    Voter(
        "dismissal",
        pattern=r"\b(?:shut up|go to hell|drop dead|get lost|screw you|piss off|nobody likes you)\b",
    ),
    Voter(
        "threat",
        pattern=r"\b(?:(?:kill|hang) yourself|(?:i'll|i will|going to) (?:kill|hurt|destroy) you)\b",
    ),
    Voter(
        "masked profanity",
        pattern=r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    ),
)


def _extract_word_features(
    lowercased: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's word id, the feature ids of each distinct word and its stems, and each text's word count."""
    words = tokenize(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7f\pL\pM\pN]", " "),
        NOT_ALPHANUMERIC,
    )
    word_ids, distinct_words = words.numbered()
    distinct_words = distinct_words.cast(pa.string())
    features = [hash_terms(distinct_words)]
    word_lengths = pc.utf8_length(distinct_words).to_numpy()
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, stem_length), "*", ""
        )
        features.append(
            np.where(word_lengths >= stem_length, hash_terms(stems), _NO_STEM)
        )
    return word_ids, np.stack(features), words.per_text


@dataclass(frozen=True)
class VoterEnsemble:
    """A set of voters and the ``vocabulary`` of hashed terms to count, which includes every voter's terms."""

    voters: tuple[Voter, ...]
    vocabulary: np.ndarray

    def evidence(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words``, its ``hits`` per voter, and its vocabulary ``terms`` and their ``counts``."""
        lowercased = pc.utf8_lower(texts.fill_null(""))
        vocab_size = len(self.vocabulary)
        word_ids, features, n_words = _extract_word_features(lowercased)
        term_idx = pc.index_in(features.ravel(), pa.array(self.vocabulary)).fill_null(
            vocab_size
        )
        term_idx = term_idx.to_numpy().reshape(features.shape)
        matched_positions = np.flatnonzero(
            (term_idx < vocab_size).any(axis=0)[word_ids]
        )
        text_idx, term_idx = (
            segment_ids(n_words)[matched_positions],
            term_idx[:, word_ids[matched_positions]],
        )

        def count_hits(voter: Voter) -> np.ndarray:
            if voter.pattern:
                return pc.count_substring_regex(lowercased, voter.pattern).to_numpy()
            in_lexicon = np.append(
                np.isin(self.vocabulary, list(voter.terms), kind="sort"), False
            )
            return np.bincount(
                text_idx[in_lexicon[term_idx].any(axis=0)], minlength=len(texts)
            )

        hit_matrix = np.stack(
            [count_hits(voter) for voter in self.voters], axis=1, dtype=np.int64
        )
        pair_keys, counts = np.unique(
            (text_idx * (vocab_size + 1) + term_idx)[term_idx < vocab_size],
            return_counts=True,
        )
        terms_per_text = np.bincount(
            pair_keys // (vocab_size + 1), minlength=len(texts)
        )
        return struct_column(
            n_words=n_words,
            hits=list_column(hit_matrix.ravel(), np.full(len(texts), len(self.voters))),
            terms=list_column(
                (pair_keys % (vocab_size + 1)).astype(np.int32), terms_per_text
            ),
            counts=list_column(counts.astype(np.int32), terms_per_text),
        )


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for docs in iter_chunks(batches, "text", 8 << 20):
        word_ids, features, n_words = _extract_word_features(
            pc.utf8_lower(docs["text"])
        )
        pair_keys = np.sort(word_ids * docs.num_rows + segment_ids(n_words))
        word_idx, text_idx = np.divmod(
            pair_keys[run_start_mask(pair_keys)], docs.num_rows
        )
        is_toxic = docs["toxic"].to_numpy()[text_idx] == POSITIVE
        n_toxic, n_clean = (
            np.bincount(word_idx[mask], minlength=features.shape[1])
            for mask in (is_toxic, ~is_toxic)
        )
        for terms in features:
            yield pa.record_batch(
                {"term": terms, "toxic": n_toxic, "clean": n_clean}
            ).filter(terms != _NO_STEM)


def mine_terms(labelled: DataFrame) -> dict[int, float]:
    """Return the log odds ratio of every hashed word and stem that is overrepresented in texts labelled ``toxic``."""
    occurrences = labelled.select("text", "toxic").mapInArrow(
        _count_word_occurrences, "term int, toxic long, clean long"
    )
    term_counts = saved(
        occurrences.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    toxic_total, clean_total = (
        (total or 0) + 1
        for total in term_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    log_odds = F.log(
        (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (clean_total / toxic_total)
    )
    toxic_terms = term_counts.where(
        (F.col("toxic") >= _MIN_TOXIC_OCCURRENCES) & (log_odds >= _MIN_LOG_ODDS)
    )
    # The collect is bounded: at most one row per feature id.
    return dict(toxic_terms.select("term", log_odds).collect())


def build_mined_voters(log_odds: dict[int, float]) -> list[Voter]:
    """Build lexicon voters from the mined terms at each log odds threshold, with and without stems."""
    voters = []
    for threshold in _MINING_THRESHOLDS:
        terms = frozenset(
            term for term, score in log_odds.items() if score >= threshold
        )
        words = frozenset(term for term in terms if term % 2 == 0)
        voters += [
            Voter(f"mined terms from {threshold}", terms, broad=True),
            Voter(f"mined words from {threshold}", words),
        ]
    return [voter for voter in voters if voter.terms]
