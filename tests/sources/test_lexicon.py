from fitwright.sources import lexicon
from tests.support import collect_sorted_rows


def test_line_order_is_preserved_across_input_splits(spark, as_if_large, tmp_path):
    lines = [f"line {i} " + "x" * (i % 40) for i in range(2000)]
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert collect_sorted_rows(
            lexicon.read_numbered_lines(spark, str(tmp_path / "lines.txt"))
        ) == list(enumerate(lines))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_vocab_keeps_last_duplicate_token_and_counts_blank_lines(spark, tmp_path):
    (tmp_path / "vocab.txt").write_bytes(
        "a\n\n \t##b\N{NO-BREAK SPACE}\r\nA\na \n".encode()
    )
    assert collect_sorted_rows(
        lexicon.read_vocab(spark, str(tmp_path / "vocab.txt"))
    ) == [("", 1), ("##b", 2), ("A", 3), ("a", 4)]


def test_duplicate_word_keeps_first_index_and_last_valid_vector(table, both_sizes):
    texts = [
        "b 1 2",
        "short 1",
        " a\t3  4 ",
        "b 5 6",
        "b 7 junk",
        "",
        "c 1 2 3",
        "d 8 9",
    ]
    lines = table(enumerate(texts), "line_no int, line_text string")
    assert collect_sorted_rows(lexicon.parse_word_vectors(lines, 2, max_words=2)) == [
        ("a", 1, [3, 4]),
        ("b", 0, [5, 6]),
    ]
    assert collect_sorted_rows(
        lexicon.find_malformed_vector_lines(lines, 2), "line_no"
    ) == [(1,), (4,), (5,), (6,)]
