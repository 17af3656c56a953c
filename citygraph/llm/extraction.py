"""Main text of web pages by a linear-chain conditional random field over their text blocks.

Each leaf block of a page is tagged as article or not. The features are the tags and names around the
block and the shape of its text; neighbouring tags depend on each other. The weights are learned once
per process from labelled pages, by gradient ascent on the likelihood, and sent to the tasks, which
decode each page with the Viterbi algorithm."""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygraph.llm.html_blocks import Block, blocks
from citygraph.llm.html_pages import labelled_page

TRAINING_PAGES = 250
STEPS = 120


def features(block: Block) -> set[str]:
    text, n = block.text, len(block.text)
    shape = {"bias", f"length {min(n, 400).bit_length()}"}
    if 2 * block.linked > n:
        shape.add("mostly links")
    if text[-1] in ".!?:;\"'":
        shape.add("ends a sentence")
    if text[0] == "©" or text[:9].lower() == "copyright":
        shape.add("copyright")
    return shape | block.context


class BlockTagger:
    """``weights`` give, per feature, how much it speaks for the article; ``moves[a, b]`` scores tag ``b``
    after tag ``a`` (1: article)."""

    def __init__(self, weights: dict[str, float], moves: np.ndarray):
        self.weights = weights
        self.moves = moves.tolist()
        self.known: dict[frozenset[str], float] = {}

    def _score(self, block: Block) -> float:
        context = self.known.get(block.context)
        if context is None:
            if len(self.known) > 10_000:
                self.known.clear()
            context = self.known[block.context] = sum(self.weights.get(f, 0.0) for f in block.context)
        return context + sum(self.weights.get(f, 0.0) for f in features(Block(block.text, block.linked, frozenset())))

    def tag(self, page: list[Block]) -> list[bool]:
        """The most likely tags of all blocks of a page together."""
        (stay_out, enter), (leave, stay_in) = self.moves
        out, article, back = 0.0, 0.0, []
        for i, block in enumerate(page):
            score = self._score(block)
            if i == 0:
                out, article = 0.0, score
                continue
            back.append((article + leave > out + stay_out, article + stay_in >= out + enter))
            out, article = max(out + stay_out, article + leave), max(out + enter, article + stay_in) + score
        tags = [article > out] if page else []
        for from_article in reversed(back):
            tags.append(from_article[tags[-1]])
        return tags[::-1]

    def main_text(self, html: str | None) -> str:
        page = blocks(html) if html else []
        return "\n".join(b.text for b, keep in zip(page, self.tag(page)) if keep)


def labelled_blocks(page: list[tuple[str, bool]]) -> tuple[list[Block], list[bool]]:
    """The blocks of a labelled page with their tags, found by marking the text of article pieces."""
    marked = "".join(piece.replace(">", ">\x01") if keep else piece for piece, keep in page)
    found = blocks(marked)
    tags = ["\x01" in b.text for b in found]
    cleaned = [(Block(t, b.linked, b.context), tag) for b, tag in zip(found, tags) if (t := b.text.replace("\x01", "").strip())]
    return [b for b, _ in cleaned], [tag for _, tag in cleaned]


def fit(pages: list[tuple[list[Block], list[bool]]], steps: int = STEPS, penalty: float = 0.02) -> BlockTagger:
    """Maximum likelihood weights for labelled pages, with an L2 penalty, by Adam over all pages at once."""
    sets = [[features(b) for b in page] for page, _ in pages]
    names = {f: i for i, f in enumerate(sorted({f for page in sets for s in page for f in s}))}
    longest = max(map(len, sets))
    y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for p, page in enumerate(sets):
        y[p, :len(page)], real[p, :len(page)] = pages[p][1], True
    x = np.zeros((real.sum(), len(names)), np.float32)
    for row, s in zip(x, (s for page in sets for s in page)):
        row[[names[f] for f in s]] = 1
    pairs = real[:, 1:]
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = theta[-4:].reshape(2, 2)
        local = np.zeros((len(pages), longest, 2))
        local[real, 1] = x @ theta[:-4].astype(np.float32)
        ahead, behind = np.zeros_like(local), np.zeros_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1]) + local[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = local[:, t + 1] + behind[:, t + 1]
            new = np.logaddexp(moves[:, 0] + after[:, :1], moves[:, 1] + after[:, 1:])
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])[:, None]
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total) * real
        joint = np.exp(ahead[:, :-1, :, None] + moves + (local + behind)[:, 1:, None, :] - total[..., None, None])
        slope = np.concatenate([(y - chance)[real].astype(np.float32) @ x, (seen - joint[pairs].sum(0)).ravel()])
        slope = slope / len(pages) - penalty * theta / 10
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return BlockTagger({f: float(theta[i]) for f, i in names.items()}, theta[-4:].reshape(2, 2))


@lru_cache(maxsize=1)
def default_tagger() -> BlockTagger:
    rng = random.Random(17)
    return fit([labelled_blocks(labelled_page(rng)) for _ in range(TRAINING_PAGES)])


def main_texts(pages: DataFrame, tagger: BlockTagger | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages(page_id, url, html)``.

    The text joins the article's blocks by line breaks. A null or empty page, or one without an
    article, gives an empty text. Repeated rows give repeated results; other columns are not read."""
    tagger = tagger or default_tagger()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([tagger.main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    read = pages.select("page_id", "url", "html")
    kind = read.schema["page_id"].dataType.simpleString()
    return read.mapInArrow(extract, f"page_id {kind}, url string, text string").select(
        "*", F.length("text").cast("bigint").alias("n_chars"))
