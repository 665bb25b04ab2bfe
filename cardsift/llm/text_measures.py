"""Counting words, character classes and repetition in whole texts, with DataFrame expressions only.

Words are runs of anything but ASCII white space. Lambdas are interpreted and regular expressions are slow, so both are
kept off the bulk of the text wherever a built-in array or string function will do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    expr,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from cardsift.llm.frames import bind_once
from cardsift.operators.rows import with_columns_evaluated_once

SYMBOLS = "#*$%&|<>"

# Everything else forms one more class.
CHARACTER_CLASSES = {
    "small_letters": r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "white_space": r"\x20\x09-\x0D",
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:?'"()\-\p{Pi}\p{Pf}、。，""",
}

# A script is numbered by its block of 128 code points. These span several: their first and last code point.
WIDE_SCRIPTS = {
    "ethiopic": (0x1200, 0x139F),
    "kana and han": (0x3040, 0x9FFF),
    "hangul": (0xAC00, 0xD7FF),
}
LATIN, NO_SCRIPT = 0, -1


def split_on_whitespace(text: Column) -> Column:
    """The words, and an empty string wherever two separators meet."""
    return split(_normalize_whitespace(text), " ")


def word_hash(word: Column) -> Column:
    """An odd 64-bit number."""
    return xxhash64(word).bitwiseOR(1)


def with_text_metrics(texts: DataFrame) -> DataFrame:
    """To rows of a non-null ``text``, add working columns and these measures.

    - ``n_chars``, ``word_chars``, ``n_symbols``: all code points, those in words, and those among the ``SYMBOLS``.
    - ``n_words``, ``n_repeat_words``: all words, and those in five-word windows that occur more than once.
    - ``n_dup_lines``: the lines with a word that equal an earlier line.
    - ``class_counts``: an array that follows ``CHARACTER_CLASSES``.
    - ``script``: ``LATIN`` if at least half of the letters are, else that of the median other letter, or ``NO_SCRIPT``.
    - ``words``, ``windows``: the hashes of all words and of all five-word windows.
    """
    rows = with_columns_evaluated_once(
        texts,
        n_chars=length("text"),
        spaces=expr("octet_length(text) - octet_length(replace(text, ' '))"),
        # Little of most texts is left without a to z and spaces, so counting classes in the rest is cheap.
        rest=regexp_replace("text", "[a-z ]+", ""),
        hashes=transform(split_on_whitespace(col("text")), word_hash),
        lines=expr(r"filter(split(text, '\n'), line -> line RLIKE r'\S')"),
    )
    classes = {
        name: _count_remaining_chars(characters)
        for name, characters in CHARACTER_CLASSES.items()
    }
    classes["small_letters"] += expr("n_chars - length(rest) - spaces")
    classes["white_space"] += col("spaces")
    rows = with_columns_evaluated_once(
        rows,
        class_counts=array(*classes.values()),
        n_symbols=_count_remaining_chars(SYMBOLS).cast("bigint"),
        n_dup_lines=expr("bigint(size(lines) - size(array_distinct(lines)))"),
        words=array_remove("hashes", word_hash(lit(""))),
        foreign=regexp_replace("rest", r"[\x{0}-\x{36F}\p{IsLatin}[^\p{L}\p{M}]]+", ""),
    )
    counted = {
        name: col("class_counts")[place] for place, name in enumerate(CHARACTER_CLASSES)
    }
    rows = with_columns_evaluated_once(
        rows,
        n_words=size("words").cast("bigint"),
        word_chars=(col("n_chars") - counted["white_space"]).cast("bigint"),
        script=_detect_script(
            col("foreign"), counted["small_letters"] + counted["capitals"]
        ),
    )
    return _with_repeated_word_count(rows)


def word_hash_bounds(words: Column) -> Column:
    """The even numbers just under and just over each word's hash."""
    return flatten(
        transform(transform(words, word_hash), lambda odd: array(odd - 1, odd + 1))
    )


def with_word_counts(measured: DataFrame) -> DataFrame:
    """To rows from ``with_measures``, add ``word_counts`` of the words with these ``fences``, in order of their hashes.

    Sorted together with the fences, all occurrences of a word lie between its two. So one sort counts any number.
    """
    rows = with_columns_evaluated_once(
        measured, fenced=expr("sort_array(concat(words, fences))")
    )
    rows = with_columns_evaluated_once(
        rows,
        posts=expr("filter(sequence(0, size(fenced)), at -> get(fenced, at) & 1 = 0)"),
    )
    counts = "transform(sequence(1, size(posts), 2), upper -> posts[upper] - posts[upper - 1] - 1)"
    return with_columns_evaluated_once(
        rows, word_counts=expr(f"if(size(fences) > 0, {counts}, NULL)")
    )


def _normalize_whitespace(text: Column) -> Column:
    for separator in "\t\n\v\f\r":
        text = replace(text, lit(separator), lit(" "))
    return text


def _detect_script(foreign: Column, n_letters: Column) -> Column:
    def block(point: Column) -> Column:
        return (
            coalesce(
                *(
                    when(point.between(*ends), ends[0])
                    for ends in WIDE_SCRIPTS.values()
                ),
                point,
            )
            / 128
        )

    median = F.ascii(sort_array(split(foreign, ""))[floor(length(foreign) / 2)])
    of_letters = when(2 * length(foreign) <= n_letters, LATIN).otherwise(
        bind_once(median, block)
    )
    return when(n_letters == 0, NO_SCRIPT).otherwise(of_letters).cast("int")


def _count_remaining_chars(characters: str) -> Column:
    return length(regexp_replace("rest", f"[^{characters}]+", ""))


def _with_repeated_word_count(rows: DataFrame) -> DataFrame:
    """Windows are compared by 64-bit hashes, and are sorted only in a text that has two equal ones.

    To sort plain numbers, a window's position takes the place of its hash's low bits; neighbours in that order that
    agree in the other bits are then compared in full.
    """
    steps = {
        "n_windows": "greatest(size(words) - 4, 0)",
        "low": "shiftleft(1L, length(bin(n_windows))) - 1",
        "pairs": "zip_with(words, slice(words, 2, size(words)), (word, next) -> word ^ (next >> 1))",
        "windows": """transform(slice(pairs, 1, n_windows),
                                (pair, at) -> pair ^ (pairs[at + 2] >> 2) ^ (words[at + 4] >> 4))""",
        "has_repeats": "size(array_distinct(windows)) < n_windows",
        "tagged": "if(has_repeats, transform(windows, (hash, at) -> (hash & ~low) | at), array())",
        "ordered": "sort_array(tagged)",
        "neighbours": """zip_with(ordered, slice(ordered, 2, n_windows),
                                  (one, next) -> if((one ^ next | low) = low, array(one & low, next & low), NULL))""",
        "twins": "filter(neighbours, at -> at IS NOT NULL AND windows[at[0]] = windows[at[1]])",
        "starts": "sort_array(flatten(twins))",
        "n_repeat_words": """aggregate(transform(starts, (at, index) -> least(at - get(starts, index - 1), 5)),
                                       0L, (covered, further) -> covered + further)""",
    }
    for name, expression in steps.items():
        rows = with_columns_evaluated_once(rows, **{name: expr(expression)})
    return rows
