"""Token counts of documents under a unigram vocabulary, with scores shared in a trie.

The best segmentation of a word under a unigram vocabulary is found from the left: the best score
of a prefix is the best, over all pieces that end there, of the score before the piece plus the
piece's own. That depends on the prefix alone, so distinct words are put into a trie whose nodes
hold the score and number of tokens of their prefix: each shared prefix is scored once, and the
node where a word ends holds its count.

Scores come from the order of the vocabulary file, whose pieces are sorted by frequency: a piece
of rank *r* gets the logarithm of ``1 / (r + 1)``, as in Zipf's law. Characters outside the vocabulary
count as one token for each byte.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tgraph.llm.bpe import share_file
from tgraph.llm.tables import id_and_text, table

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
#: Score of one byte of a character that no piece covers, below that of any piece.
BYTE_SCORE = -20.0
#: The trie and the word counts are begun anew beyond so many nodes; this changes no count.
MOST_NODES = 1_000_000


class UnigramTrie:
    """Counts the tokens of words; ``pieces`` maps the vocabulary to scores (log-probabilities)."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.clear()

    def clear(self) -> None:
        #: Node 0 is the root; ``step`` leads from ``node << 21 | character`` to the next node.
        self.step: dict[int, int] = {}
        self.score, self.tokens = [0.0], [0]
        self.counts: dict[str, int] = {}

    def insert(self, word: str) -> int:
        """The number of tokens of ``word``, which scores the prefixes that are new to the trie."""
        step, score, tokens, piece_score = self.step, self.score, self.tokens, self.pieces.get
        path, node = [0], 0
        for end, char in enumerate(word, 1):
            key = node << 21 | ord(char)
            node = step.get(key)
            if node is None:
                size = len(char.encode("utf-8", "replace"))
                best, count = score[path[-1]] + size * BYTE_SCORE, tokens[path[-1]] + size
                for start in range(max(0, end - self.longest), end):
                    own = piece_score(word[start:end])
                    if own is not None and score[path[start]] + own > best:
                        best, count = score[path[start]] + own, tokens[path[start]] + 1
                node = step[key] = len(score)
                score.append(best)
                tokens.append(count)
            path.append(node)
        return tokens[node]

    def count(self, text: str) -> int:
        """Tokens of a text, each word with a start mark before it."""
        words, counts = text.split(), self.counts
        if len(self.score) > MOST_NODES:
            self.clear()
            counts = self.counts
        for new in {*words}.difference(counts):
            counts[new] = self.insert(WORD_START + new)
        return sum(map(counts.__getitem__, words))


@functools.lru_cache(maxsize=2)
def _trie(path: str) -> UnigramTrie:
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return UnigramTrie({model.id_to_piece(i): -math.log(rank + 1) for rank, i in enumerate(usable, 1)})


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every whole text, without a shuffle. Null, empty and blank
    texts have no tokens; repeated rows are counted each."""
    name = share_file(docs.sparkSession, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _trie(SparkFiles.get(name))
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            counts = [[len(t.split()) for t in texts], [trie.count(t) for t in texts]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", "n_words", "n_tokens"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole document table, to plan sequence lengths and budgets."""
    return count_tokens(table(spark, folder, "documents"))
