"""Token counts of a byte-pair tokenizer, from a finite-state machine compiled from its vocabulary.

The tokenizer merges the best-scored neighbouring pieces until none can merge. Every prefix of a
text then has one last piece, and which piece that is depends only on recent characters: a
candidate is right if it stays apart from the piece before it when the two are tokenized alone.
The recent possibilities form the state, each transition carries the change in the number of
pieces, and transitions are compiled when a text first needs them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perpwatch.llm.text import whole_text

MARK = "\N{LOWER ONE EIGHTH BLOCK}"  # stands for a space in the vocabulary
CHUNK = 1 << 16
MOST_KEPT = 400_000


def read_scores(model: bytes) -> dict[str, float]:
    """The pieces of a SentencePiece BPE model that spells unknown characters as bytes."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    norm = proto.normalizer_spec
    if (proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback
            or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
        raise ValueError("needs a BPE model with byte fallback that leaves texts as they are")
    return {p.piece: p.score for p in proto.pieces if p.type == p.NORMAL}


class PieceCounter:
    """Deterministic transducer from characters to numbers of pieces."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.starts = {p[:n] for p in scores for n in range(1, len(p) + 1)}
        self.merging = {c for p in scores if len(p) > 1 for c in p}
        self.parts: dict[str, tuple[str, str]] = {}
        self.clear()

    def clear(self) -> None:
        # A state lists (piece begun, piece before it, pieces since): all ways on from here.
        start = (("", None, 0),)
        self.states: list[tuple] = [start]
        self.numbers = {start: 0}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.ways: dict[tuple, tuple] = {}
        self.apart: dict[tuple[str, str], bool] = {}
        self.known: dict[str, int] = {}

    def last_merge(self, piece: str) -> tuple[str, str]:
        """The two parts that were merged last when the piece is tokenized alone: best score first, then leftmost."""
        if piece not in self.parts:
            pieces = list(piece)
            while len(pieces) > 2:
                i = min((-self.scores[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in self.scores)[1]
                pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
            self.parts[piece] = pieces[0], pieces[1]
        return self.parts[piece]

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether two pieces side by side remain two.

        Takes back the merges inside them, latest first. Each time, the parts that then met at the
        border must not have had a merge that came before the one taken back.
        """
        score = self.scores.get
        if left + right in self.scores:
            return False
        while len(left) > 1 or len(right) > 1:
            latest_left = score(left) if len(left) > 1 else 1.0
            latest_right = score(right) if len(right) > 1 else 1.0
            if latest_left < latest_right:
                left, limit, tie = self.last_merge(left)[1], latest_left, False
            else:
                right, limit, tie = self.last_merge(right)[0], latest_right, True
            border = score(left + right)
            if border is not None and (border > limit or tie and border == limit):
                return False
        return True

    def compile(self, state: int, char: str) -> tuple[int, int]:
        """The transition of a state by a character: next state, change in the number of pieces."""
        grown = [(begun + char, before, since) for begun, before, since in self.states[state]]
        for last, before, since in grown:
            if last in self.scores or len(last) == 1:
                fits = before is None or self.apart.get((before, last))
                if fits is None:
                    fits = self.apart[before, last] = self.stays_apart(before, last)
                if fits:
                    break
        change = since + (1 if last in self.scores else len(last.encode("utf-8", "surrogatepass")))
        after = [(p, b, n - change) for p, b, n in grown if p in self.starts]
        after.append(("", last, 0))
        after = tuple([self.ways.setdefault(way, way) for way in after])
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        move = self.moves[state][char] = number, change
        return move

    def run(self, segment: str) -> int:
        """Pieces of a segment: the numbers on the way through the machine, summed."""
        state = total = 0
        for char in segment:
            state, change = self.moves[state].get(char) or self.compile(state, char)
            total += change
        return total

    def segment_count(self, segment: str) -> int:
        count = self.known.get(segment)
        if count is None:
            if len(self.states) > MOST_KEPT or len(self.known) > 2 * MOST_KEPT:
                self.clear()
            count = self.known[segment] = self.run(segment)
        return count


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk of text does to the machine, whatever state it is entered in.

    At the borders between segments the machine is back at its start. So what comes before a chunk
    matters only to ``head``, the part before its first border, and only ``tail``, the part after its last,
    matters to what follows. ``inner`` counts the pieces between; it is None for a chunk without a
    border, which is all head.
    """

    head: str
    inner: int | None = None
    tail: str = ""


class TextCounter:
    """Counts the pieces of a text by composing the maps of its chunks."""

    def __init__(self, machine: PieceCounter):
        self.machine = machine
        # No piece has a space after another character, and hardly any vocabulary joins line breaks.
        other = rf"[^{MARK}]" if "\n" in machine.merging else rf"[^{MARK}\n]"
        self.segments = re.compile(rf"{MARK}*{other}+|{MARK}+|\n")

    def read(self, chunk: str) -> ChunkMap:
        found = self.segments.findall(chunk)
        if len(found) < 2:
            return ChunkMap(chunk)
        return ChunkMap(found[0], sum(map(self.machine.segment_count, found[1:-1])), found[-1])

    def total(self, part: ChunkMap) -> int:
        count = self.machine.segment_count
        return count(part.head) if part.inner is None else count(part.head) + part.inner + count(part.tail)

    def join(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks. Joining is associative, so any order of joins will do."""
        if left.inner is None and right.inner is None:
            return self.read(left.head + right.head)
        middle = self.read((left.head if left.inner is None else left.tail) + right.head)
        if left.inner is None:
            if middle.inner is None:
                return ChunkMap(middle.head, right.inner, right.tail)
            known = middle.inner + self.machine.segment_count(middle.tail)
            return ChunkMap(middle.head, known + right.inner, right.tail)
        if right.inner is None:
            if middle.inner is None:
                return ChunkMap(left.head, left.inner, middle.head)
            known = middle.inner + self.machine.segment_count(middle.head)
            return ChunkMap(left.head, left.inner + known, middle.tail)
        return ChunkMap(left.head, left.inner + self.total(middle) + right.inner, right.tail)

    def count(self, text: str, chunk: int = CHUNK) -> int:
        """Pieces of a text: neighbouring chunks are joined in pairs, level by level."""
        if not text:
            return 0
        text = MARK + text.replace(" ", MARK)
        maps = [self.read(text[at:at + chunk]) for at in range(0, len(text), chunk)]
        while len(maps) > 1:
            odd = maps[-1:] if len(maps) % 2 else []
            maps = [self.join(a, b) for a, b in zip(maps[::2], maps[1::2])] + odd
        return self.total(maps[0])


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``model_path`` names a SentencePiece BPE model on the machine that starts the job; its vocabulary
    is sent to the executors. Counts are those of the model without begin, end or other added
    tokens. A null or empty text has 0 of both. Repeated rows repeat; an empty table gives no rows.
    """
    with open(model_path, "rb") as file:
        # A worker keeps a broadcast object between tasks, and with it the transitions compiled so far.
        machine = docs.sparkSession.sparkContext.broadcast(PieceCounter(read_scores(file.read())))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TextCounter(machine.value)
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "n_bytes": rows["n_bytes"],
                                "n_tokens": [counter.count(t) for t in rows["content"]]})

    return docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("content")
                       ).mapInPandas(count, docs.select("doc_id").schema.add("n_bytes", "long").add("n_tokens", "long"))
