"""Token counting with a unigram tokenizer, using a trie to cache results for shared prefixes.

A unigram tokenizer segments each pre-token into the pieces with the highest total score (Kudo,
2018). The best score for a prefix depends only on that prefix, so each task inserts its distinct
pre-tokens into a trie, computes the Viterbi forward score once per node, and reads each pre-token's
token count from its terminal node. No shuffle is required.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import RaggedArray, map_text_chunks, encode_utf8
from tillhouse.llm.frames import with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's space marker, and the penalty it subtracts from the lowest piece score for an
# unknown character.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0

_CHUNK_BYTES = 4 << 20
_OUTPUT_SCHEMA = pa.schema(
    {"n_pretokens": pa.int64(), "n_tokens": pa.int64(), "log_prob": pa.float64()}
)


def load_pieces(model_file: str | None = None) -> dict[str, float]:
    """Load a SentencePiece vocabulary as a mapping from piece to natural log probability.

    Defaults to ``DEFAULT_MODEL`` in the directory set by ``TOKENIZER_DIR``. BPE models store integer
    ranks instead of probabilities, so their probabilities are derived from Zipf's law.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_piece_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(
    docs: DataFrame, pieces: Mapping[str, float], max_trie_nodes: int = 600_000
) -> DataFrame:
    """Add each text's ``n_pretokens``, ``n_tokens`` and the ``log_prob`` of its best segmentation.

    Each text is prefixed with a space and split into pre-tokens before each run of spaces and on
    both sides of each newline. Out-of-vocabulary characters fall back to one token per UTF-8 byte.
    Ties go to the segmentation with fewer tokens. Each task resets its trie on reaching
    ``max_trie_nodes``, which bounds memory use without affecting results.

    Null and empty texts have no tokens. Texts and pre-tokens are never truncated. Each row is
    counted independently, including duplicates. Empty input returns no rows.
    """
    trie = ForwardTrie(pieces, max_trie_nodes)

    def count_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        pretokens, pretoken_ids = _pretokenize(texts)
        pretoken_stats = np.fromiter(
            map(trie.insert, pretokens), [("count", "i8"), ("score", "f8")]
        )
        totals = [
            pretoken_ids.sums(pretoken_stats[field][pretoken_ids.values])
            for field in ("count", "score")
        ]
        return pretoken_ids.sizes(), *totals

    return with_struct_fields(
        docs, map_text_chunks(F.col("text"), count_batch, _OUTPUT_SCHEMA, _CHUNK_BYTES)
    )


class ForwardTrie:
    """A pre-token trie that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, pieces: Mapping[str, float], max_nodes: int):
        # Index every suffix of each piece so the backward search can stop at the first miss.
        suffixes = {
            piece[start:]: -math.inf
            for piece in pieces
            for start in range(1, len(piece))
        }
        self._endings = suffixes | dict(pieces)
        self._unknown = min(pieces.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, pretoken: str) -> tuple[int, float]:
        """Insert a pre-token and return its token count and score, computing only uncached nodes."""
        if len(self._children) >= self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for character in pretoken:
            edge = node << 21 | ord(character)
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._add_node(pretoken, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _add_node(self, pretoken: str, path: list[int]) -> int:
        """Add a node extending ``path`` by one character, scored over all pieces that end there."""
        scores = self._scores
        counts = self._counts
        suffixes = self._endings
        end = len(path)
        last_char = pretoken[end - 1]
        piece_score = suffixes.get(last_char, -math.inf)
        n_tokens = 1
        if piece_score == -math.inf:
            piece_score = self._unknown
            n_tokens = len(last_char.encode())
        best_score = scores[path[-1]] + piece_score
        best_count = counts[path[-1]] + n_tokens
        for start in range(end - 2, -1, -1):
            piece_score = suffixes.get(pretoken[start:end])
            if piece_score is None:
                break
            score = scores[path[start]] + piece_score
            if (
                score > best_score
                or score == best_score
                and counts[path[start]] + 1 < best_count
            ):
                best_score = score
                best_count = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(best_count)
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])


def _pretokenize(texts: pa.Array) -> tuple[list[str], RaggedArray]:
    """Return the distinct pre-tokens, and each text as a list of indexes into them."""
    data, text_offsets = encode_utf8(
        pc.replace_substring(texts, _SPACE_MARK, " "), before=" "
    )
    is_space = data == ord(" ")
    is_newline = data == ord("\n")
    is_start = is_newline.copy()
    is_start[1:] |= is_newline[:-1] | is_space[1:] & ~is_space[:-1]
    is_start[text_offsets[:-1]] = True
    offsets = np.append(np.flatnonzero(is_start), len(data))
    pretokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = pretokens.dictionary_encode()
    # The space prepended to an empty text does not count as a pre-token.
    is_valid = ~np.isin(offsets[:-1], text_offsets[:-1][np.diff(text_offsets) == 1])
    pretoken_ids = RaggedArray(
        encoded.indices.to_numpy()[is_valid],
        np.searchsorted(offsets[:-1][is_valid], text_offsets),
    )
    return encoded.dictionary.to_pylist(), pretoken_ids
