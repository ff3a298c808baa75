"""Rows made up for the tests, and a way to compare results."""

BASE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen"
ROWS = [
    (0, BASE),
    (1, BASE),
    (2, BASE.upper()),
    (3, BASE + " eighteen"),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "short text"),
    (8, "short text"),
    (8, "short text"),
    (9, "a  b   c \n\n\n d... ,x <|endoftext|> it's 12,5 naïve 日本語　テスト 🙂"),
    (10, "x" * 30_000),
    (11, " ".join(f"w{i} and" for i in range(9_000))),
    (None, "no id here, but words all the same"),
]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)
