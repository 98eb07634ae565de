"""Language identification by cross-parsing.

Each text is greedily split, left to right, into the longest phrases found in a language sample.
The phrase count times the log of the sample length estimates the bits needed to encode the text in
that language, and the language with the lowest cost is predicted. See Ziv and Merhav, "A Measure of
Relative Entropy Between Individual Sequences" (1993).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import make_text_udf
from tickloom.llm.corpus import bounded_sample_per_group, in_fold, read_input
from tickloom.llm.texts import CodePointBlock, fold_code_point

UNDETERMINED = "und"

_END_OF_TEXT, _UNSEEN = 0, 1
_SPACE = ord(" ")
_LANE_LENGTH = 512


def _normalize_to_bytes(texts: pa.Array | list[str]) -> np.ndarray:
    """Encode texts as lowercase UTF-8, with a space after each word and a NUL after each text."""
    code_points = CodePointBlock(texts)
    letters = code_points.translate(lambda char: fold_code_point(char, "LM") or _SPACE)
    letters = np.insert(letters, code_points.bounds[1:], _END_OF_TEXT)
    keep_mask = letters != _SPACE
    keep_mask[1:] |= letters[:-1] > _SPACE
    return np.frombuffer(
        letters[keep_mask].tobytes().decode("utf-32-le").encode(), np.uint8
    )


def build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return transitions that, starting at state 0, match exactly the substrings of ``symbols``."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(state_transitions, suffix_link, length):
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], max_lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class CrossParser:
    """Splits texts into the longest phrases that occur in a reference sample.

    The sample's suffix automaton is expanded into a complete transition table. When a symbol cannot
    extend the current phrase, it leads to an extra state that starts a new phrase with that symbol.
    """

    def __init__(self, sample: np.ndarray):
        alphabet = np.setdiff1d(sample, [_END_OF_TEXT])
        self._width = len(alphabet) + 2
        self._symbol_of = np.full(256, _UNSEEN, np.uint8)
        self._symbol_of[[_END_OF_TEXT, *alphabet]] = [
            _END_OF_TEXT,
            *range(2, self._width),
        ]
        self.bits_per_phrase = math.log2(len(sample))

        transitions = build_suffix_automaton(self._symbol_of[sample].tolist())
        self._first_opener = len(transitions)
        num_states = len(transitions) + self._width
        phrase_start_states = np.arange(
            len(transitions), num_states, dtype=np.min_scalar_type(num_states)
        )
        table = np.tile(phrase_start_states, (num_states, 1))
        for state, state_transitions in enumerate(transitions):
            for symbol, target in state_transitions.items():
                table[state, symbol] = target
        table[phrase_start_states] = table[table[0]]
        table[0] = phrase_start_states
        table[:, _END_OF_TEXT] = 0
        self._table = table.ravel()

    def phrase_starts(self, text_bytes: np.ndarray) -> np.ndarray:
        """Return a boolean mask marking the first byte of each longest-match phrase."""
        symbols = self._symbol_of[
            np.pad(text_bytes, (0, -len(text_bytes) % _LANE_LENGTH))
        ]
        lanes = np.ascontiguousarray(symbols.reshape(-1, _LANE_LENGTH).T)
        lane_states = np.zeros((_LANE_LENGTH + 1, lanes.shape[1]), self._table.dtype)
        for step, step_symbols in enumerate(lanes):
            lane_states[step + 1] = self._table[
                lane_states[step].astype(np.intp) * self._width + step_symbols
            ]
        states = lane_states[1:].T.ravel()
        self._join_lanes(memoryview(symbols), memoryview(states))
        return states[: len(text_bytes)] >= self._first_opener

    def _join_lanes(self, symbols: memoryview, states: memoryview) -> None:
        """Correct the states at lane boundaries in place.

        Lanes are parsed independently, so each starts with a new phrase. Reparse each lane from the
        previous lane's final state until the two parses converge.
        """
        table = memoryview(self._table)
        width = self._width
        for start in range(_LANE_LENGTH, len(states), _LANE_LENGTH):
            state = states[start - 1]
            for pos in range(start, start + _LANE_LENGTH):
                state = table[state * width + symbols[pos]]
                if state == states[pos]:
                    break
                states[pos] = state


class LanguageIdentifier:
    """Predicts a text's language using one cross-parser per language sample."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(lang for lang in samples if _has_letter(samples[lang]))
        self._parsers = [
            CrossParser(_normalize_to_bytes([samples[lang]])) for lang in self.languages
        ]

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sample_chars: int = 32_000,
        sample_rows: int = 250,
        max_languages: int = 48,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null.

        Args:
            labelled_df: The training data.
            sample_chars: Maximum characters per language, taken as one passage per sampled row.
                Each language's transition table has up to two rows per sample byte (about 5 MB).
            sample_rows: Maximum rows sampled per language.
            max_languages: Input with more languages than this is rejected, to bound the model size.
        """
        valid_df = labelled_df.filter(F.col("text").rlike(r"\p{L}")).select(
            "lang", "text"
        )
        sample_df = bounded_sample_per_group(
            valid_df, "lang", sample_rows, ["text"], max_languages
        )
        passage_length = F.floor(
            sample_chars / F.count("*").over(Window.partitionBy("lang"))
        )
        start = F.pmod(
            F.hash("text"), F.greatest(F.length("text") - passage_length, F.lit(0)) + 1
        )
        passages_df = sample_df.select(
            "lang", F.substr("text", start + 1, passage_length).alias("passage")
        )
        sample_text = F.array_join(F.sort_array(F.collect_set("passage")), " ")
        return cls(dict(passages_df.groupBy("lang").agg(sample_text).collect()))

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte`` for each full text.

        Case and non-letter characters are ignored. The score approaches 1 as the top language's
        margin grows. Ties are broken alphabetically and score at most 0.5. Null texts and texts
        without letters get ``und`` with score 0, as do all texts if the model has no languages.
        """
        return make_text_udf(
            self._judge, "lang string, score double, bits_per_byte double"
        )(text)

    def _judge(self, block: pa.Array) -> list[tuple]:
        texts = block.to_pylist()
        unknown_result = (UNDETERMINED, 0.0, None)
        if not self.languages:
            return [unknown_result] * len(texts)
        text_bytes = _normalize_to_bytes(texts)
        bounds = np.append(0, np.flatnonzero(text_bytes == _END_OF_TEXT) + 1)
        bits = np.empty((len(self._parsers), len(texts)))
        for lang_bits, parser in zip(bits, self._parsers):
            phrase_counts = np.add.reduceat(
                parser.phrase_starts(text_bytes), bounds[:-1], dtype=np.int64
            )
            lang_bits[:] = phrase_counts * parser.bits_per_phrase
        min_bits = bits.min(axis=0)
        # A phrase count's standard deviation is roughly its square root, so scale margins by that.
        scores = 1 / np.exp((min_bits - bits) / np.sqrt(min_bits + 1)).sum(axis=0)
        return [
            (
                (self.languages[lang_idx], score, bits_per_byte)
                if _has_letter(text)
                else unknown_result
            )
            for text, lang_idx, score, bits_per_byte in zip(
                texts, bits.argmin(axis=0), scores, min_bits / np.diff(bounds)
            )
        ]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    docs = read_input(spark, data_dir)
    is_held_out = in_fold(3, 1)
    prediction = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify("text")
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "found.bits_per_byte",
    )
