"""What makes two lines repeats: their normal forms, fingerprints and pigeonhole keys. DataFrame operations only."""

from __future__ import annotations

import math
import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotatlas.functions.columns import bind_once
from lotatlas.llm import block_simhash
from lotatlas.llm.block_simhash import NUM_BLOCKS, encode_feature
from lotatlas.llm.edit_distance import are_within

# Up to these lengths, a line's characters are features too, and its keys spare every two blocks.
_CHAR_FEATURE_LINE_LENGTH = 32
_SHORT_LINE_LENGTH = 80
# The numbers of the fingerprints of a line's characters, of its words dealt anew, and of its words in one part.
_SPELLING, _REDEALT, _WHOLE = range(3)
_CHARACTER_WEIGHT = 2
# By a word's bytes. Longer words weigh as much as the last.
_WORD_WEIGHTS = [1 + size // 3 for size in range(13)]
# A replaced word or character leaves one block and enters another.
_EXCLUDED_BLOCKS = 2
# Scripts that are written without spaces, in which every character is a word.
_IDEOGRAPH_PATTERN = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}])"


def _lowercase_per_character(line: Column) -> Column:
    """Each character in lower case by itself. `lower` alone makes two of a dotted I, and minds a sigma's place."""
    return F.lower(
        F.when(
            line.contains("İ") | line.contains("Σ"), F.translate(line, "İΣ", "iσ")
        ).otherwise(line)
    )


def _word_feature(word: Column) -> Column:
    weights = F.lit(_WORD_WEIGHTS).cast("array<bigint>")
    weight = F.coalesce(F.get(weights, F.octet_length(word)), F.lit(_WORD_WEIGHTS[-1]))
    return encode_feature(F.xxhash64(word), weight)


def _character_features(ordered: Column) -> Column:
    """Equal ones of the `ordered` characters are told apart by a number, so a typo changes two features at most."""
    return F.transform(
        ordered,
        lambda each, at: encode_feature(
            F.xxhash64(each, at - F.array_position(ordered, each)), _CHARACTER_WEIGHT
        ),
    )


@dataclass(frozen=True)
class LineSearchConfig:
    """What makes two lines repeats, and how hard to look for them.

    They link if 1 - edit distance / longer length of their normal forms is at least `min_similarity`. With
    `fold_digits`, digits count as punctuation, which merges the likes of page counters but also the rows of tables.

    A fingerprint covers at most `span` distinct words. A word weighs one, plus one per three bytes up to twelve, and
    a key holds words of at least `key_weight`. Lowering either finds lines with more changes and lets more unrelated
    ones meet. Lines whose fingerprints differ in more than `max_distance` of their 224 bits are not compared.
    """

    min_similarity: float = 0.85
    fold_digits: bool = False
    span: int = 64
    key_weight: int = 10
    max_distance: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.min_similarity <= 1 or not 0 < self.span <= 128:
            raise ValueError(
                "The least similarity must lie in (0, 1], and the span from 1 to 128."
            )

    def allowed_edits(self, one: Column, other: Column) -> Column:
        """The greatest edit distance of two similar lines of these lengths."""
        return (F.greatest(one, other) * (1 - self.min_similarity) + 1e-9).cast("int")

    def _words(self, line: Column) -> Column:
        in_word = "LM" if self.fold_digits else "LMN"
        # A plain list of the first 256 code points spares most characters the slower test of their Unicode class.
        listed = "".join(
            each
            for each in map(chr, range(256))
            if unicodedata.category(each)[0] in in_word
        )
        classes = "".join(rf"\p{{{category}}}" for category in in_word)
        phrases = F.regexp_extract_all(
            _lowercase_per_character(line), F.lit(f"(?:[ {listed}]+|[{classes}]+)++"), 0
        )
        return F.array_remove(F.split(F.concat_ws(" ", phrases), " "), "")

    def normal_forms(self, lines: Column) -> Column:
        """The runs of letters and digits of each line, in lower case and joined by spaces. Broken UTF-8 parts words."""
        return F.concat_ws(" ", self._words(lines))

    def fingerprints(self, lines: DataFrame) -> DataFrame:
        """The fingerprints in place of each `line`: its `node` and `length`, their `part`, `is_lead` and `print`.

        A line's words are cut into parts, and once more if a longer line that it may link with has more parts. If
        they are hardly more than the blocks, the two that an edit changes may hold nearly all of them, so they are also
        dealt a second, independent time. An empty form has no fingerprint.
        """
        others = lines.drop("line").columns
        length = F.col("length")
        kind = F.col("kind")
        formed = lines.withColumn("words", self._words(F.col("line"))).withColumn(
            "form", F.concat_ws(" ", "words")
        )
        measured = formed.withColumns(
            {"node": F.xxhash64("form"), "length": F.length("form").cast("bigint")}
        )
        unspaced = F.array_remove(
            F.split(F.regexp_replace("form", _IDEOGRAPH_PATTERN, "$1 "), " "), ""
        )
        words = F.when(F.octet_length("form") > 2 * length, unspaced).otherwise(
            F.col("words")
        )
        hashed = measured.withColumn(
            "features", F.array_distinct(F.transform(words, _word_feature))
        )

        # The kinds beyond the whole are cuts into two, four and more parts.
        fewest, most = (
            _WHOLE
            + F.ceil(
                F.log2(F.greatest(F.size("features") / share / self.span, F.lit(1)))
            ).cast("int")
            for share in (1, self.min_similarity)
        )
        wanted = {
            _SPELLING: length <= _CHAR_FEATURE_LINE_LENGTH,
            _REDEALT: F.size("features") <= NUM_BLOCKS + 1,
        }
        further = (
            F.when(is_wanted, F.lit([number])).otherwise(F.array())
            for number, is_wanted in wanted.items()
        )
        kinds = F.when(length > 0, F.concat(F.sequence(fewest, most), *further))
        # An outer explosion has no filter below it, which would compute the features twice.
        listed = hashed.select(
            "*", F.posexplode_outer(kinds).alias("nth", "kind")
        ).filter(kind.isNotNull())
        features = (
            F.when(
                kind == _SPELLING,
                bind_once(_character_features, F.sort_array(F.split("form", ""))),
            )
            .when(kind == _REDEALT, F.transform("features", block_simhash.redealt))
            .otherwise(F.col("features"))
        )
        parts = F.expr(f"shiftleft(1, greatest(kind - {_WHOLE}, 0))")
        sets = listed.select(
            *others,
            "node",
            "length",
            "nth",
            "kind",
            features.alias("features"),
            parts.alias("parts"),
        )
        return block_simhash.fingerprints(sets).select(
            *others,
            "node",
            "length",
            (F.least(kind, F.lit(_WHOLE)) + parts - 1 + F.col("part"))
            .cast("bigint")
            .alias("part"),
            F.expr("nth = 0 AND part = 0").alias("is_lead"),
            "print",
        )

    def keys(self, prints: DataFrame) -> DataFrame:
        """Each of the `prints` with each `key` of its pigeonhole blocks.

        A short line takes every choice of blocks that spares as many as a replaced word or character can change. A
        longer one takes each block, with as many of the next as it needs to be telling.
        """
        length = F.col("length")
        short = prints.filter(length <= _SHORT_LINE_LENGTH)
        longer = prints.filter(length > _SHORT_LINE_LENGTH * self.min_similarity)
        choices = block_simhash.build_block_combination_keys(
            short, _EXCLUDED_BLOCKS, math.ceil(0.6 * self.key_weight)
        )
        return choices.union(
            block_simhash.build_block_run_keys(longer, self.key_weight)
        )

    def are_close(self, one: Column, other: Column) -> Column:
        """Whether two structs are near enough, in `length` and Hamming distance of their `print`, to be compared."""
        is_alike = F.abs(one["length"] - other["length"]) <= self.allowed_edits(
            one["length"], other["length"]
        )
        return is_alike & (
            block_simhash.hamming_distance(one["print"], other["print"])
            <= self.max_distance
        )

    def are_similar(self, one: Column, other: Column) -> Column:
        """Whether two normal forms are within the allowed edits."""
        return are_within(
            one, other, self.allowed_edits(F.length(one), F.length(other))
        )
