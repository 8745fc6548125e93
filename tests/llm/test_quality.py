import re
import textwrap
from collections import Counter
from random import Random

import pytest
import regex

from tellscope.llm import quality, queries
from tests.compare import assert_same_rows, get_query_plan, collect_sorted_tuples
from tests.llm.corpora import (
    documents,
    prose,
    read_table_tuples,
    with_conflicting_columns,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 10 or 100 * num_repeated > 20 * len(words),
    )


def is_junk(line):
    def match_ratio(pattern, aggregate=sum):
        return aggregate(
            [0, *(len(m[0]) for m in re.finditer(pattern, line, re.ASCII))]
        ) / len(line)

    phrases = "|".join(quality.BOILERPLATE_PHRASES)
    return (
        match_ratio(" [|·›>]( |$)") > 0.08
        or match_ratio(rf"(?i)(?<![a-z])({phrases})\b|^\s*(©[^.]*|read more\W*$)", max)
        > 0.08
        or match_ratio("[#*$%&|<>{}~^]") > 0.15
        or match_ratio(r"( \S++)\1\1\1+") > 0.4
        or (
            not regex.search(r"\p{Ll}", line)
            and regex.search(r"\p{Lu}\S?[!?]{2}", line)
        )
    )


def has_sentence_ending(line):
    ending_pattern = r"""[.!?…][\p{Pe}\p{Pf}\p{Pi}"']*([ \t-\r]|$)|:[ \t-\r]*$"""
    return regex.search(
        rf"{ending_pattern}|(?![.!?])[\p{{STerm}}།\p{{Thai}}\p{{Lao}}]", line
    )


def reference_clean_text(text):
    """Return the cleaned text and whether the document is kept, evaluating lines in reverse."""
    lines = (text or "").split("\n")
    kept_lines = []
    next_prose_line = None
    for line in reversed(lines):
        if not line.strip(" \t\v\f\r"):
            kept_lines.append(line)
            next_prose_line = None
            continue
        width = next_prose_line and len(line) + 1 + len(
            re.search(r"[^ \t-\r]+", next_prose_line)[0]
        )
        is_wrapped = next_prose_line and width > max(30, 0.8 * len(next_prose_line))
        is_prose = not is_junk(line) and (has_sentence_ending(line) or is_wrapped)
        next_prose_line = line if is_prose else None
        kept_lines += [line] if is_prose else []
    total_chars = sum(map(len, lines))
    kept_chars = sum(map(len, kept_lines))
    return (
        "\n".join(reversed(kept_lines)),
        not measures(text)[-1] and 5 * (total_chars - kept_chars) <= 2 * total_chars,
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng, fragments = Random(6), [*"aab  \n\r\t\v#\xa0😀", " a", " a", ".\n"]
    texts = [
        None,
        "",
        " \n\n ",
        "a " * 6,
        "a b c d e " * 2,
        prose(1, 80_000),
        "x" * 300_000,
    ]
    texts += [" ab" * 50_000, f"p q r s t {prose(2, 40)} p q r s t"]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 70))) for _ in range(300)]
    rows = [*enumerate(texts), (None, texts[4]), (None, texts[4])]
    result_df = quality.evaluate_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [(doc_id, *measures(text), "own row") for doc_id, text in rows]
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS, "row"), expected
    )
    assert result_df.filter("kept AND base_failed").isEmpty()
    assert quality.evaluate_quality(documents(spark, [])).count() == 0


def test_each_rule_removes_matching_line_and_preserves_prose(spark):
    # The failing lines are synthetic test data.
    failing_lines = {
        "boilerplate": "This site uses cookies.",
        "navigation": "Home | News | Sport | About us.",
        "shouting": "BUY!! NOW!! CHEAP!!",
        "stutter": "so so so so so so very very very very very good.",
        "symbols": "best### price$$$ here*** today.",
        "unpunctuated": "12 comments",
    }
    body = f"{prose(1, 40)}\n\nShe said: “It costs $5 & more.”\nThey are:\n彼は来た。"
    body += "\nAll rights reserved.\nLicensed under CC BY 4.0."
    rows = [
        (doc_id, f"{line}\n{body}")
        for doc_id, line in enumerate(failing_lines.values())
    ]
    result_df = quality.evaluate_quality(documents(spark, rows))
    assert collect_sorted_tuples(
        result_df, "doc_id", "line_faults", "clean_text", "kept"
    ) == [(doc_id, [rule], body, True) for doc_id, rule in enumerate(failing_lines)]


def test_preserves_prose_across_scripts_and_wrap_widths(spark):
    paragraph = (
        "The river rises in the hills to the north of the old town and winds for many miles through "
        "meadows and orchards before it reaches the mill, where a weir built by Benedictine monks "
        "still holds back enough water to turn the wheel on all but the driest days of August. Few "
        "visitors come this far, although the path along the bank is level and shaded for most of "
        "its length by willows that the farmers cut back every third winter."
    )
    texts = [
        "یہ دریا پہاڑوں سے نکلتا ہے اور شہر کے پاس سے گزرتا ہے۔ لوگ اس کے کنارے سیر کرتے ہیں۔",
        "Գետը սկիզբ է առնում լեռներից և հոսում է քաղաքի միջով։ Մարդիկ զբոսնում են նրա ափին։",
        "ወንዙ ከተራሮች ተነስቶ በከተማው መሃል ያልፋል። ሰዎች በየቀኑ ጠዋት በወንዙ ዳር በእግር ይጓዛሉ።",
        "แม่น้ำ ไหล จาก ภูเขา ผ่าน เมือง เก่า ผู้คน ชอบ เดินเล่น ริมฝั่ง ทุกเช้า",
        paragraph,
        *(textwrap.fill(paragraph, width) for width in (32, 50, 72, 120)),
        textwrap.fill(paragraph, 72, initial_indent="    ").replace("\n", "\r\n"),
        f"{paragraph} The mill has a privacy policy of its own.",
    ]
    result_df = quality.evaluate_quality(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(result_df, "doc_id", "clean_text", "kept") == [
        (doc_id, text, True) for doc_id, text in enumerate(texts)
    ]


def test_keeps_unpunctuated_lines_only_when_they_wrap_into_prose(spark):
    long_line = "words that fill a line of some width but never end"
    lines = [
        long_line,
        f"{long_line} {long_line}",
        f"{long_line}.",
        "Yes.",
        "Home",
        "",
        "Click here now.",
        "終わり。",
    ]
    rng = Random(3)
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(400)]
    texts += [f"{long_line}\n" * 20_000 + ending for ending in ("Yes.", "Home")]
    result_df = quality.evaluate_quality(documents(spark, enumerate(texts)))
    expected = [
        (doc_id, *reference_clean_text(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "clean_text", "kept") == expected
    assert [text for _, text, _ in expected[-2:]] == [texts[-2], ""]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_query_matches_reference_implementation(spark, tables, size):
    rows = read_table_tuples(tables(size), "documents", "doc_id", "text")
    expected = [
        (doc_id, *measures(text), reference_clean_text(text)[1])
        for doc_id, text in rows
    ]
    result_df = queries.quality_verdicts(spark, tables(size))
    assert_same_rows(
        collect_sorted_tuples(result_df, "doc_id", *METRIC_COLUMNS, "kept"), expected
    )


def test_drops_document_only_when_max_loss_is_exceeded(spark):
    sentence = "One two three four five six seven eight nine ten and eleven."
    rows = [(size, f"{sentence}\n{'x' * size}") for size in (40, 41)]
    result_df = quality.evaluate_quality(documents(spark, rows), max_loss=0.4)
    actual = collect_sorted_tuples(result_df, "doc_id", "base_failed", "kept")
    assert actual == [(40, False, True), (41, False, False)]


def test_query_agrees_with_quality_labels_without_shuffle(spark, tables):
    data_dir = tables("sf0.1")
    result_df = queries.quality_verdicts(spark, data_dir)
    predictions = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(result_df, "doc_id", "base_failed", "kept")
    }
    labels = read_table_tuples(data_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, predictions[doc_id][1])
        for doc_id, label in labels
        if not predictions[doc_id][0]
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]
    assert "Exchange" not in get_query_plan(result_df)
