"""Encode texts into the ids of a SentencePiece BPE model, and decode ids into text.

The encoder does not run merges over the text. For each prefix of a word it stores
the one token that can end the prefix's encoding. That token is found among the
vocabulary entries ending there (an Aho-Corasick automaton lists them): it is the
entry that may follow the last token of the prefix before it. Two tokens may stand
side by side if merging their joined text gives just these two. Following the stored
tokens from the end of the word to its start gives the ids.

Merges never cross the start of a word, nor two characters that no vocabulary entry has
side by side. So texts are encoded in such parts, and each worker remembers those it has seen.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotapanel.llm.common import kept_by_worker, read_table

SPACE = "▁"
#: Runs of spaces with the word behind them, and newlines.
UNITS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
#: Words, prefixes and pairs of tokens, each, that one worker remembers at most.
REMEMBERED = 500_000
#: Texts whose ids and decoded text a worker holds at once.
TEXTS_AT_ONCE = 500

#: Parts of words longer than this many characters are encoded apart from the shared prefix table.
LONG = 64
#: Score of parts that no merge joins.
NEVER = float("-inf")

MODEL_FILE = "piece_bpe_32k.model"


class Vocabulary:
    """The pieces and merge order of a SentencePiece BPE model, without the library's own encoder."""

    def __init__(self, model: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        self.end_id = model.eos_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids = [0] * 256
        self.surfaces = [""] * size
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte = int(piece[3:5], 16)
                self.byte_ids[byte] = i
                # Bytes from 128 on wait as lone surrogates until their neighbours complete a character.
                self.surfaces[i] = chr(byte) if byte < 128 else chr(0xDC00 + byte)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece] = i
                self.scores[piece] = model.get_score(i)
                self.surfaces[i] = piece.replace(SPACE, " ")
        self.longest = max(map(len, self.ids))
        # Characters that stand side by side in some piece; words fall apart between all others.
        self.neighbours = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        if any(piece.strip(SPACE) and SPACE in piece[1:] for piece in self.ids):
            raise ValueError("pieces that hold a space after their first character are not supported")

    def bytes_of(self, char: str) -> list[int]:
        """Ids of a character's bytes, last byte first."""
        return [self.byte_ids[byte] for byte in reversed(char.encode())]

    def merges(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """Plain byte-pair merging: join the best-scored neighbours, leftmost first, until none can be joined.

        Gives the score of each merge and the parts it leaves.
        """
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(left + right, NEVER) for left, right in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                return
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            yield best, parts

    def merge(self, text: str) -> list[str]:
        """The parts that plain merging leaves of ``text``."""
        parts = list(text)
        for _, parts in self.merges(text):
            pass
        return parts


class Codec:
    """Encoder and decoder over one :class:`Vocabulary`; keeps what it has worked out for words and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words: dict[str, tuple[int, ...]] = {}
        self.last_tokens: dict[str, str] = {"": ""}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.histories: dict[str, tuple[bool, list[float], list[str], list[str]]] = {}
        self.automaton = ahocorasick.Automaton()
        for piece in vocabulary.ids:
            self.automaton.add_word(piece, (piece, len(piece)))
        self.automaton.make_automaton()

    def history(self, piece: str) -> tuple[bool, list[float], list[str], list[str]]:
        """How merging builds a piece: whether it ends as one part, merge scores, first and last part at each moment."""
        known = self.histories.get(piece)
        if known is None:
            scores, first, last, left = [], [piece[0]], [piece[-1]], len(piece)
            for score, parts in self.vocabulary.merges(piece):
                scores.append(score)
                first.append(parts[0])
                last.append(parts[-1])
                left = len(parts)
            known = self.histories[piece] = (left == 1, [*scores, NEVER], first, last)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives just these two tokens.

        Each side's merges happen in their own order, the better-scored side first. The
        border falls if joining the parts beside it ever scores better than both next merges.
        """
        whole_left, scores_left, _, ends = self.history(left)
        whole_right, scores_right, starts, _ = self.history(right)
        if not (whole_left and whole_right):
            return False
        i = j = 0
        while True:
            own = max(scores_left[i], scores_right[j])
            across = self.vocabulary.scores.get(ends[i] + starts[j], NEVER)
            if across > own or (across == own != NEVER and scores_left[i] < own):
                return False
            if own == NEVER:
                return True
            if scores_left[i] == own:
                i += 1
            else:
                j += 1

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` ('' where nothing can merge with it) in an encoding."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        known = self.pairs[left, right] = self.stay_apart(left, right) if left else self.history(right)[0]
        return known

    def add_prefixes(self, text: str) -> None:
        """Store the last token of each prefix of ``text`` that the table lacks, '' if it is outside the vocabulary."""
        table, pairs = self.last_tokens, self.pairs
        done = len(text) - 1
        while text[:done] not in table:
            done -= 1
        for end, (piece, length) in self.automaton.iter(text, max(0, done + 1 - self.vocabulary.longest)):
            if end < done:
                continue
            while done < end:  # no entry ends there
                done += 1
                table[text[:done]] = ""
            pair = table[text[: end + 1 - length]], piece
            known = pairs.get(pair)
            if known or known is None and self.fits(*pair):
                done = end + 1
                table[text[:done]] = piece
        for end in range(done + 1, len(text) + 1):
            table[text[:end]] = ""

    def encode_word(self, text: str) -> list[int]:
        """Ids of a text whose spaces, if any, all stand at its start."""
        if text.startswith(SPACE * 2):  # the last space goes to the word if the word's first token takes it
            spaces = len(text) - len(text.lstrip(SPACE))
            word = text[spaces - 1 :]
            ids = self.encode_word(word) if len(word) > 1 else []
            alone = not ids or ids[0] == self.vocabulary.ids[SPACE]
            run = SPACE * (spaces if alone else spaces - 1)
            return [self.vocabulary.ids[piece] for piece in self.vocabulary.merge(run)] + ids[alone:]
        found, start, neighbours = [], 0, self.vocabulary.neighbours
        for end, pair in enumerate(map(add, text, text[1:]), 1):
            if pair not in neighbours:
                found += self.encode_part(text[start:end])
                start = end
        return found + self.encode_part(text[start:])

    def encode_part(self, text: str) -> list[int]:
        """Ids of a part of a word: its last token, then that of the prefix before it, back to the start."""
        if len(text) > LONG:
            return self.encode_long(text)
        table, found, end = self.last_tokens, [], len(text)
        if len(table) >= REMEMBERED:
            table.clear()
            table[""] = ""
        if text not in table:
            self.add_prefixes(text)
        ids = self.vocabulary.ids
        while end:
            piece = table[text[:end]]
            if piece:
                found.append(ids[piece])
                end -= len(piece)
            else:
                found += self.vocabulary.bytes_of(text[end - 1])
                end -= 1
        return found[::-1]

    def encode_long(self, text: str) -> list[int]:
        """The same for a part of any length, with a table by position that is not kept."""
        last, found, end = [""] * (len(text) + 1), [], len(text)
        for stop, (piece, length) in self.automaton.iter(text):
            pair = last[stop + 1 - length], piece
            if not last[stop + 1] and (self.pairs.get(pair) or self.fits(*pair)):
                last[stop + 1] = piece
        while end:
            piece = last[end]
            found.extend([self.vocabulary.ids[piece]] if piece else self.vocabulary.bytes_of(text[end - 1]))
            end -= len(piece) or 1
        return found[::-1]

    def encode(self, text: str | None) -> array:
        """Ids of a text followed by the end id; a null text counts as empty."""
        out = array("i")
        words = self.words
        if text:
            for unit in UNITS.findall(SPACE + text.replace(" ", SPACE)):
                ids = words.get(unit)
                if ids is None:
                    if len(words) >= REMEMBERED:
                        words.clear()
                    ids = words[unit] = tuple(self.encode_word(unit))
                out.extend(ids)
        out.append(self.vocabulary.end_id)
        return out

    def decode(self, ids) -> str:
        """The text of a sequence of ids; control ids stand for nothing, bytes that form no character for U+FFFD."""
        surfaces = self.vocabulary.surfaces
        text = "".join([surfaces[i] for i in ids])
        if not text.isascii():
            text = text.encode("utf-8", "surrogateescape").decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


def codec(model: bytes) -> Codec:
    """The worker's codec for a model; later tasks of the same worker go on with the words it knows."""
    return kept_by_worker(("codec", model), lambda: Codec(Vocabulary(model)))


def encode_and_decode(text: Column, model_path: str) -> Column:
    """Struct of ``ids`` (array<int>, with an end id) and ``decoded`` (the text those ids decode to).

    A null or empty text gives the end id alone and the empty text.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                ids, ends, decoded = array("i"), [0], []
                for text in batch[start : start + TEXTS_AT_ONCE]:
                    row = own.encode(text.as_py())
                    ids.extend(row)
                    ends.append(len(ids))
                    decoded.append(own.decode(row))
                rows = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)))
                yield pa.StructArray.from_arrays([rows, pa.array(decoded, pa.string())], ["ids", "decoded"])

    return tokenize(text)


def tokenize_documents(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    coded = read_table(spark, folder, "documents").select("doc_id", encode_and_decode(F.col("text"), path).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
