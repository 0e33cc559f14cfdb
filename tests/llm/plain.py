"""Naive reference implementations that share no code with the corpus operators under test."""

import base64
import os
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def duplicate_window_positions(items, width, counts):
    """Return the positions covered by any window with a count greater than one."""
    starts = [
        i
        for i, window in enumerate(sliding_windows(items, width))
        if counts[window] > 1
    ]
    return {start + offset for start in starts for offset in range(width)}


def deduplicate_words(texts, width):
    """Return each text's words, excluding every n-gram that occurs more than once in the corpus."""
    counts = Counter(
        window for text in texts for window in sliding_windows(words_of(text), width)
    )
    deduped = []
    for words in map(words_of, texts):
        removed = duplicate_window_positions(words, width, counts)
        deduped.append([word for i, word in enumerate(words) if i not in removed])
    return deduped


def deduplicate_line_windows(texts, width=3):
    """Remove previously seen windows of non-blank lines, processing the texts in order."""
    seen, deduped = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        for window in sliding_windows(
            [i for i, line in enumerate(lines) if words_of(line)], width
        ):
            content = tuple(lines[i].strip(" \t\r\x0b\x0c") for i in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        deduped.append(
            text and "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return deduped


def text_statistics(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(duplicate_window_positions(words, 3, Counter(sliding_windows(words, 3)))),
    )


def word_shingles(text, width):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def near_duplicate_components(texts, width, threshold_pct):
    """Map each document ID to the smallest ID in its Jaccard-similarity connected component."""
    shingles = {doc_id: word_shingles(text, width) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in {
        pair
        for ids in {*map(tuple, postings.values())}
        for pair in combinations(ids, 2)
    }:
        if b not in components[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def load_tiktoken_encoding(name="byte_bpe_50k.tiktoken"):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    """Encode each full text with the ``tokenizers`` library and append token ID 0."""
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
