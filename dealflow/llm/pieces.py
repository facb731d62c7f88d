"""SentencePiece tokenization and detokenization using a given model file.

An Aho-Corasick automaton over the vocabulary scans each word once. At each position, its output links yield the
pieces that end there, and each updates that position's best score. This is Viterbi without a stored lattice.

- In a unigram model, a path's score is the sum of its pieces' log probabilities.
- In a BPE model, scores are merge priorities, so their sum is meaningless. However, a path is the BPE segmentation
  if and only if running BPE on each adjacent pair of pieces reproduces that pair. Transitions score 0 for such
  pairs and negative infinity otherwise, which leaves exactly one path to each position.

In both cases the ids match those of the `sentencepiece` library, which is only used for normalization here. With
byte fallback and no normalization rules, every text round-trips, except that U+2581 becomes a space.

No shuffle is required. Null text produces null ids, and empty text an empty array. Rows are processed
independently, including duplicates, and empty input produces an empty result. Output columns overwrite input
columns of the same name.
"""

import math
import re
from array import array
from collections.abc import Callable, Hashable, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as proto

from dealflow.llm.batches import make_scalar_udf, broadcast_with_classes
from dealflow.llm.columns import pack_row, unpack_row
from dealflow.llm.vocabularies import read_vocabulary

_SPACE = "▁"
_UNKNOWN_ID = -1
# How far an unknown character scores below the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHE_KEY_LENGTH = 64


def encode_documents(
    docs: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Tokenize `text`, adding `ids` and `n_tokens`. With `verify`, `round_trips` flags whether decoding restores it."""
    model = broadcast_with_classes(
        docs.sparkSession, PieceModel(read_vocabulary(model_path))
    )

    def encode(text: str | None) -> dict | None:
        if text is None:
            return None
        ids = model.value.encode(text)
        return {
            "ids": ids,
            "round_trips": model.value.decode(ids) == text if verify else None,
        }

    result = make_scalar_udf(encode, "struct<ids: array<int>, round_trips: boolean>")(
        "text"
    )
    new_cols = {
        "ids": F.col("result.ids"),
        "n_tokens": F.coalesce(F.array_size("result.ids"), F.lit(0)).cast("bigint"),
    }
    if verify:
        new_cols["round_trips"] = F.coalesce("result.round_trips", F.lit(True))
    return docs.select(pack_row(), result.alias("result")).select(
        unpack_row(docs.columns, **new_cols)
    )


def decode_documents(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids` into a `text` column. Null and out-of-vocabulary ids map to the unknown piece."""
    model = broadcast_with_classes(
        df.sparkSession, PieceModel(read_vocabulary(model_path))
    )
    decode_udf = make_scalar_udf(
        lambda ids: None if ids is None else model.value.decode(ids), "string"
    )
    return df.withColumn(
        "text",
        decode_udf(F.transform("ids", lambda id_: F.coalesce(id_, F.lit(_UNKNOWN_ID)))),
    )


class _BoundedCache(dict):
    """A size-bounded memoization cache. Evicts the newest entries (LIFO), since frequent keys appear early."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self._compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            for _ in range(_MAX_CACHE_ENTRIES // 4):
                self.popitem()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value


class PieceModel:
    """A unigram or BPE tokenizer loaded from a serialized SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = proto.ModelProto.FromString(serialized)
        spec = model.trainer_spec
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                "only unigram and BPE models that mark the beginning of words are supported"
            )
        if any(piece.type == piece.UNUSED for piece in model.pieces) or all(
            piece.piece != _SPACE for piece in model.pieces
        ):
            raise ValueError(
                "models with unused pieces, or without one for a space, are not supported"
            )
        self._normalizer = SentencePieceProcessor(model_proto=serialized)
        self._merges = spec.model_type == spec.BPE
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._pieces = [piece.piece for piece in model.pieces]
        self._scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == piece.NORMAL
        }
        self._unknown_id = self._normalizer.unk_id()

        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(self._pieces)}
        self._byte_ids = (
            [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)]
            if spec.byte_fallback
            else None
        )
        self._surfaces = np.array(
            [_piece_to_bytes(piece, spec.unk_surface) for piece in model.pieces], object
        )
        self._automaton, unknown_score = (
            ahocorasick.Automaton(),
            min(self._scores.values()) - _UNKNOWN_PENALTY,
        )
        for piece in {*self._scores, *"".join(self._scores)}:
            score = 0.0 if self._merges else self._scores.get(piece, unknown_score)
            self._automaton.add_word(
                piece,
                (
                    piece_to_id[piece] if piece in self._scores else _UNKNOWN_ID,
                    len(piece),
                    score,
                ),
            )
        self._automaton.make_automaton()

        self._symbols = {
            piece.piece: piece_to_id[piece.piece]
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        }
        self._words = _build_word_pattern(list(self._scores), list(self._symbols))
        self._ids_of_word, self._may_follow = _BoundedCache(
            self._encode_word
        ), _BoundedCache(self._stay_apart)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        # UTF-8 cache keys use less memory than strings, where the space marker forces two bytes per character.
        words = map(str.encode, self._words.findall(self._normalizer.normalize(text)))
        return np.frombuffer(
            b"".join(map(self._ids_of_word.__getitem__, words)), np.intc
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids to text. Control pieces are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        ids = np.asarray(ids, np.int64)
        ids = np.where((ids >= 0) & (ids < len(self._pieces)), ids, self._unknown_id)
        text = b"".join(self._surfaces[ids].tolist()).decode(errors="replace")
        return text.removeprefix(" ") if self._adds_space else text

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode()
        if word in self._symbols:
            return array("i", [self._symbols[word]]).tobytes()
        last_pieces, ids, end = self._viterbi(word), [], len(word)
        while end:
            piece_id = last_pieces[end]
            if piece_id != _UNKNOWN_ID:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(word[end - 1].encode())
                ]
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            end -= 1 if piece_id == _UNKNOWN_ID else len(self._pieces[piece_id])
        return array("i", reversed(ids)).tobytes()

    def _viterbi(self, word: str) -> list[int]:
        """Return the id of the last piece on the best path to each position, for backtracking."""
        best_scores = [0.0] + [-math.inf] * len(word)
        last_pieces = [_UNKNOWN_ID] * (len(word) + 1)
        is_unigram = not self._merges
        is_valid_pair = self._may_follow
        for position, (piece_id, length, score) in self._automaton.iter(word):
            end = position + 1
            score += best_scores[end - length]
            if score > best_scores[end] and (
                is_unigram or is_valid_pair[last_pieces[end - length], piece_id]
            ):
                best_scores[end], last_pieces[end] = score, piece_id
        return last_pieces

    def _stay_apart(self, piece_ids: tuple[int, int]) -> bool:
        """Check whether BPE on two concatenated pieces reproduces them, merging by priority and then leftmost first."""
        expected = [
            self._pieces[piece_id] for piece_id in piece_ids if piece_id != _UNKNOWN_ID
        ]
        parts = list("".join(expected))
        while len(parts) > 1:
            priorities = [
                self._scores.get(left + right, -math.inf)
                for left, right in zip(parts, parts[1:])
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            i = priorities.index(max_priority)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected


def _piece_to_bytes(piece: "proto.ModelProto.SentencePiece", unk_surface: str) -> bytes:
    if piece.type == piece.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    return (
        {piece.CONTROL: "", piece.UNKNOWN: unk_surface}
        .get(piece.type, piece.piece.replace(_SPACE, " "))
        .encode()
    )


def _build_word_pattern(pieces: list[str], symbols: list[str]) -> re.Pattern:
    """Build a pre-tokenization regex that splits at boundaries no piece spans, so results can be cached per word.

    A user-defined symbol is always a separate word. Out-of-vocabulary characters can only appear at the end of a word.
    """
    symbol_pattern = "|".join(map(re.escape, sorted(symbols, key=len, reverse=True)))

    def repeat_pattern(char_pattern: str, quantifier: str) -> str:
        return (
            f"(?:(?!{symbol_pattern}){char_pattern})" if symbols else char_pattern
        ) + quantifier

    vocab_chars = re.escape("".join(sorted(set("".join(pieces)) - {_SPACE})))
    if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
        char_classes = [vocab_chars + _SPACE]
    else:
        char_classes = [*map(re.escape, _find_connected_charsets(pieces)), vocab_chars]
    body_pattern = "|".join(
        repeat_pattern(f"[{chars}]", "+")
        for chars in [*char_classes, f"^{vocab_chars}{_SPACE}"]
    )
    word_pattern = (
        f"{repeat_pattern(_SPACE, '*')}(?:{body_pattern})|{repeat_pattern(_SPACE, '+')}"
    )
    return re.compile(f"{symbol_pattern}|{word_pattern}" if symbols else word_pattern)


def _find_connected_charsets(pieces: list[str]) -> list[str]:
    """Group characters that co-occur in pieces into disjoint sets (e.g. Latin letters, punctuation), largest first."""
    charsets: list[set[str]] = []
    for body in (piece.lstrip(_SPACE) for piece in pieces):
        if len(body) > 1 and not any(charset.issuperset(body) for charset in charsets):
            merged = set(body).union(
                *(charset for charset in charsets if not charset.isdisjoint(body))
            )
            charsets = [
                merged,
                *(charset for charset in charsets if charset.isdisjoint(body)),
            ]
    return sorted(
        ("".join(sorted(charset)) for charset in charsets), key=len, reverse=True
    )
