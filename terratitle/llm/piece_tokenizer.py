"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text is one symbol per character; an agenda ordered by score holds the
adjacent pairs that form a piece, and the best pair is merged until none is left.
Characters outside the vocabulary become byte pieces.  No piece of such a
vocabulary holds a space after another character, so a text can be cut before
each run of spaces, and every distinct word is encoded once.

The pieces, and the rules above, come from the model file.  Words seen for the
first time in an Arrow batch are checked against the sentencepiece library.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terratitle.llm.packing import tokenizer_file
from terratitle.llm.tables import read

SPACE = "▁"
KEPT_WORDS = 1_000_000  # distinct words a worker remembers before it starts afresh
SHORT_WORD = 40  # characters up to which a plain list is the faster agenda
NO_PIECE = 1 << 62
_WORDS = re.compile(" +[^ ]*")


class PieceTokenizer:
    """One vocabulary.  ``encode`` gives the library's ids, ``decode`` its text."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        model, size = self.library, self.library.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if not special[i]}
        scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: places[score] for piece, score in scores.items()}  # the best score has rank 0
        self.bytes = {int(self.pieces[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.silent = {i for i in range(size) if model.is_control(i)}
        self.special = self.silent | self.byte_of.keys()
        self.end_id = model.eos_id()
        if len(self.bytes) != 256 or any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError(f"{model_file} is not a merge-type vocabulary with byte pieces and words cut at spaces")

    def encode_word(self, word: str) -> list[int]:
        """The ids of one run of spaces with what follows it, spaces written as U+2581."""
        merged, ids = self._merge(word), self.ids
        try:
            return [ids[piece] for piece in merged]
        except KeyError:  # characters outside the vocabulary
            return [i for piece in merged for i in ([ids[piece]] if piece in ids else map(self.bytes.get, piece.encode("utf-8", "replace")))]

    def _merge(self, word: str) -> list[str]:
        symbols, ranks = list(word), self.ranks
        pairs = map(str.__add__, symbols, symbols[1:])
        if len(symbols) > SHORT_WORD:
            return self._merge_long(symbols, pairs)
        agenda = [ranks.get(pair, NO_PIECE) for pair in pairs]
        while agenda and (best := min(agenda)) < NO_PIECE:
            at = agenda.index(best)
            pair = symbols[at] + symbols[at + 1]
            symbols[at : at + 2] = (pair,)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = ranks.get(pair + symbols[at + 1], NO_PIECE)
            if at:
                agenda[at - 1] = ranks.get(symbols[at - 1] + pair, NO_PIECE)
        return symbols

    def _merge_long(self, symbols: list[str], pairs: Iterable[str]) -> list[str]:
        """The same with a heap for an agenda, whose cost grows with n log n."""
        ranks, last = self.ranks, len(symbols)
        agenda = [(ranks[pair], i, i + 1, pair) for i, pair in enumerate(pairs) if pair in ranks]
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or after[left] != right or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[left], symbols[right] = pair, ""
            following = after[left] = after[right]
            if following < last:
                before[following] = left
                if (joined := pair + symbols[following]) in ranks:
                    heapq.heappush(agenda, (ranks[joined], left, following, joined))
            if (previous := before[left]) >= 0 and (joined := symbols[previous] + pair) in ranks:
                heapq.heappush(agenda, (ranks[joined], previous, left, joined))
        return [s for s in symbols if s]

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut at the first space of each run of spaces, so that joining with spaces restores it."""
        text = text.replace(SPACE, " ")
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in _WORDS.findall(" " + text)]
        return text.split(" ")

    def encode(self, text: str) -> list[int]:
        return [i for word in self.words(text) for i in self.encode_word(SPACE + word.replace(" ", SPACE))]

    def decode(self, ids: list[int]) -> str:
        if self.special.isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ").removeprefix(" ")
        out, raw = [], bytearray()
        for i in ids:
            if i in self.byte_of:
                raw.append(self.byte_of[i])
                continue
            if raw:
                out.append(raw.decode("utf-8", "replace"))
                raw.clear()
            if i not in self.silent:
                out.append(self.pieces[i].replace(SPACE, " "))
        return "".join([*out, raw.decode("utf-8", "replace")]).removeprefix(" ")


class KnownWords(dict):
    """The words a worker has met, each with its ids as text; ``changed`` has the few that decode to another text."""

    def __init__(self, tokenizer: PieceTokenizer):
        super().__init__()
        self.tokenizer, self.changed = tokenizer, {}

    def learn(self, words: list[str]) -> None:
        """Encode words, check them against the library, decode them, and remember them."""
        new = {word for word in words if word not in self}
        if len(self) + len(new) > KEPT_WORDS:
            self.clear()
            self.changed.clear()
            new = set(words)
        new, tokenizer = list(new), self.tokenizer
        # Like the text that it begins, a word gets a space before it from the library.
        for word, theirs in zip(new, tokenizer.library.encode(new, num_threads=1), strict=True):
            ids = tokenizer.encode_word(SPACE + word.replace(" ", SPACE))
            if ids != theirs and word:  # the library gives no ids for an empty text
                raise ValueError(f"the word {word!r} is {ids} here and {theirs} in the sentencepiece library")
            self[word] = " ".join(map(str, ids))
            if (decoded := tokenizer.decode(ids)) != word:
                self.changed[word] = decoded

    def convert(self, text: str) -> tuple[str, str]:
        """The ids of a whole text, joined by spaces, and the text they decode to."""
        words = self.tokenizer.words(text)
        try:
            ids = " ".join(map(self.__getitem__, words))
        except KeyError:
            self.learn(words)
            ids = " ".join(map(self.__getitem__, words))
        if not self.changed.keys().isdisjoint(words):
            words = [self.changed.get(word, word) for word in words]
        return ids, " ".join(words)


@cache
def _known_words(model_file: str) -> KnownWords:
    return KnownWords(PieceTokenizer(model_file))


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per row: doc_id, pieces (ids as text, joined by spaces, end id last), n_tokens and the decoded text.

    NULL texts count as empty and have the end id alone.  Repeated rows and ids
    give a row each; other columns are left out.
    """
    model_file = model_file or tokenizer_file("piece_bpe_32k.model")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known_words(model_file)
        end = str(known.tokenizer.end_id)
        for batch in batches:
            pieces, counts, decoded = [], [], []
            for value in batch.column(1):
                ids, text = known.convert(value.as_py())
                pieces.append(f"{ids} {end}" if ids else end)
                counts.append(pieces[-1].count(" ") + 1)
                decoded.append(text)
            columns = pa.array(pieces, pa.string()), pa.array(counts, pa.int64()), pa.array(decoded, pa.string())
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "pieces", "n_tokens", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(convert, "doc_id long, pieces string, n_tokens long, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the text these decode to."""
    return encode_and_decode(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_tokens", F.sha2("pieces", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
