"""Plain Python reference implementations of the exact operators and classifier scoring."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from kinmart.llm.voters import hash_terms


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicate_groups(docs: list[tuple], threshold: str) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in docs]
    inverted_index = defaultdict(list)
    for doc_index, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(doc_index)
    group_ids = list(range(len(docs)))
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if group_ids[a] != group_ids[b] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= Fraction(threshold) * len(shingle_sets[a] | shingle_sets[b]):
            group_ids = [
                group_ids[a] if group_id == group_ids[b] else group_id
                for group_id in group_ids
            ]
    doc_ids_by_group = defaultdict(list)
    for (doc_id, _), group_id in zip(docs, group_ids):
        doc_ids_by_group[group_id] += [] if doc_id is None else [doc_id]
    canonical_ids = [
        min(doc_ids_by_group[group_id], default=None) for group_id in group_ids
    ]
    return [
        (doc_id, len(shingle_set), canonical_id, doc_id == canonical_id)
        for (doc_id, _), shingle_set, canonical_id in zip(
            docs, shingle_sets, canonical_ids
        )
    ]


def remove_duplicate_blocks(docs: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (id, text) per document, removing line blocks of at least ``min_bytes`` seen in an earlier document."""
    results, first_doc_by_block = [], {}
    for doc_id, text in sorted(docs):
        lines, duplicate_indices = text.split("\n"), set()
        trimmed_lines = tuple(line.strip(" \t\r").encode() for line in lines)
        for start, stop in combinations(range(len(lines) + 1), 2):
            block = trimmed_lines[start:stop]
            if (
                first_doc_by_block.setdefault(block, doc_id) < doc_id
                and sum(map(len, block)) >= min_bytes
            ):
                duplicate_indices.update(range(start, stop))
        results.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in duplicate_indices
                ),
            )
        )
    return results


def extract_alphanumeric_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def measure_contamination(
    docs: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return (id, word count, matched word count, matched benchmark item ids) for each document."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_alphanumeric_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = extract_alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(words) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return results


def find_duplicate_spans(docs: list[tuple], min_bytes: int) -> list[tuple]:
    """Return (id, byte length, removed spans, remaining bytes) for each document."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        hash(text[i : i + min_bytes])
        for text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(docs, texts):
        spans = []
        for i in range(len(text) - min_bytes + 1):
            if window_counts[hash(text[i : i + min_bytes])] > 1:
                spans.append(
                    {
                        "start": (
                            spans.pop()["start"]
                            if spans and spans[-1]["end"] >= i
                            else i
                        ),
                        "end": i + min_bytes,
                    }
                )
        boundaries = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(text),
        ]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                ),
            )
        )
    return results


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    def dot_with_query(candidate: list[float]) -> float:
        total = 0.0
        for query_value, candidate_value in zip(vectors[query_id], candidate):
            total += query_value * candidate_value
        return total

    scores = [
        (vec_id, dot_with_query(candidate))
        for vec_id, candidate in vectors.items()
        if vec_id != query_id
    ]
    return sorted(scores, key=lambda neighbor: (-neighbor[1], neighbor[0]))[:k]


def compute_mix_targets(
    sizes: dict, weights: dict, budget: Fraction = Fraction(1), max_epochs: int = 3
) -> dict:
    """Allocate the budget across sources by weight, redistributing the excess until none exceeds ``max_epochs``."""
    targets, remaining_budget = {
        source: 0 for source in sizes if not weights.get(source)
    }, budget * sum(sizes.values())
    while len(targets) < len(sizes):
        unallocated = [source for source in sizes if source not in targets]
        shares = {
            source: remaining_budget
            * Fraction(weights[source])
            / sum(Fraction(weights[s]) for s in unallocated)
            for source in unallocated
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in unallocated
            if shares[source] > max_epochs * sizes[source]
        }
        targets, remaining_budget = targets | (
            capped or shares
        ), remaining_budget - sum(capped.values())
    return {source: float(target) for source, target in targets.items()}


def build_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Build a prefix trie of conversation turns and return one tuple per node.

    Each tuple holds the node's id, depth, parent id, member count, child count, leaf count, words saved
    by prefix sharing, and a digest of the ids of the conversations that end at the node.
    """
    nodes = [
        {
            "depth": 0,
            "parent": None,
            "words": 0,
            "members": [],
            "ends": [],
            "children": {},
        }
    ]
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node["members"].append(conv_id)
        for turn in turns:
            if turn not in node["children"]:
                node_attrs = {
                    "depth": node["depth"] + 1,
                    "parent": node,
                    "words": len(turn[1].encode().split()),
                }
                nodes.append(node_attrs | {"members": [], "ends": [], "children": {}})
                node["children"][turn] = nodes[-1]
            node = node["children"][turn]
            node["members"].append(conv_id)
        node["ends"].append(conv_id)
    results = []
    for node in reversed(nodes if conversations else []):
        children, members = node["children"].values(), node["members"]
        node["leaves"] = sum(child["leaves"] for child in children) or 1
        node["saved"] = (len(members) - 1) * node["words"] + sum(
            child["saved"] for child in children
        )
        node_key = (
            members[0],
            node["depth"],
            node["parent"] and node["parent"]["members"][0],
        )
        digest = hashlib.sha256(",".join(map(str, node["ends"])).encode()).hexdigest()
        results.append(
            (
                *node_key,
                len(members),
                len(children),
                node["leaves"],
                node["saved"],
                digest,
            )
        )
    return results


def hash_ngram_features(
    text: str | None, max_ngram_size: int = 2, num_buckets: int = 10_000
) -> list[int]:
    words = extract_alphanumeric_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, max_ngram_size + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % num_buckets for ngram in ngrams]


def importance_sample(docs: list[tuple], targets: list[str | None]) -> list[tuple]:
    """Return (id, feature count, weight, score, rank) for each document."""
    doc_features = [hash_ngram_features(text) for _, text in docs]
    corpus_counts = Counter(bucket for features in doc_features for bucket in features)
    target_counts = Counter(
        bucket for text in targets for bucket in hash_ngram_features(text)
    )
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = [
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(10_000)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    rows = []
    for (doc_id, _), features in zip(docs, doc_features):
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        id_hash = int(
            hashlib.sha256(
                f"7:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 4294967296))
        )
        rows.append([doc_id, len(features), weight, weight + gumbel_noise, None])
    eligible = [
        row
        for row, (_, text) in zip(rows, docs)
        if len(extract_alphanumeric_words(text)) >= 20
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: 25 * len(eligible) // 100], 1):
        row[4] = rank
    return list(map(tuple, rows))


def predict_language_probabilities(network, text: str) -> np.ndarray:
    """Return language probabilities averaged over 128-byte windows, weighted by each window's letter count."""
    data, totals = text.encode(), 0
    for start in range(0, len(data), 128):
        window = data[start : start + 131].ljust(131, b"\0")
        conv_outputs = [
            sum(network.filters[k, window[offset + k]] for k in range(4))
            for offset in range(128)
        ]
        logits = (
            np.maximum(np.max(conv_outputs, axis=0) + network.bias, 0) @ network.weights
            + network.intercept
        )
        exp_logits = np.exp(logits.astype(float))
        totals += (
            exp_logits
            / exp_logits.sum()
            * sum(byte > 127 or chr(byte).isalpha() for byte in window)
        )
    return totals / totals.sum()


def score_toxicity(model, text: str) -> float:
    """Compute the toxicity classifier's score, extracting features one word at a time."""
    words, (intercept, voter_weights, term_weights) = (
        re.findall(r"[^\W_]+", text.lower()),
        model.weights,
    )
    terms_by_word = [
        hash_terms(
            pa.array([word, *(f"{word[:n]}*" for n in (4, 6) if len(word) >= n)])
        ).tolist()
        for word in words
    ]
    match_counts = [
        (
            len(re.findall(voter.pattern, text.lower()))
            if voter.pattern
            else sum(bool(voter.terms & {*terms}) for terms in terms_by_word)
        )
        for voter in model.panel.voters
    ]
    term_counts = Counter(term for terms in terms_by_word for term in terms)
    rate_scale = 100 / max(len(words), 1)
    features = [
        *match_counts,
        *(
            count * rate_scale
            for count in (
                *match_counts,
                *(term_counts[term] for term in model.panel.vocabulary),
            )
        ),
    ]
    logit = intercept[0] + sum(
        math.log1p(x) * weight
        for x, weight in zip(features, [*voter_weights, *term_weights])
    )
    return 1 / (1 + math.exp(-logit))
