"""Made-up rows for edge cases: nulls, empty and very long texts, odd spaces, repeated rows."""

ODD_TEXTS = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "\n\n x", "it's we'LL 12 345!?", "tab\tand  nbsp 　x",
    "café 你好 \U0001f600 ok", "<|endoftext|> here", "\x00 zero \x1c sep", "word " * 3000, "x" * 3000,
    "same text again and again", "same text again and again", "end with newline\n", "a\r\nb \t c   ",
]


def odd_documents(spark):
    """Documents with the texts above, ties in the id and extra columns with clashing names."""
    rows = [(i if i != 7 else 6, text, None if i % 3 == 0 else "s", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
