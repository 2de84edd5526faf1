"""The word-count tokenizer as one column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: runs of ASCII whitespace (Java's \s: space, \t, \n, \x0B, \f, \r)
# or any of the characters . ? ! ; : - / , and the double quote.
WORD_SEPARATORS = r'[\s.?!;:/,"-]+'

# Leading and trailing characters U+0000 to U+0020 are trimmed from a line.
EDGE_CONTROL = r'^[\x00-\x20]+|[\x00-\x20]+\z'


def words(line: Column) -> Column:
    """Array of the lower-case words of a line; null or blank lines give an empty array.

    Apostrophes, brackets, digits, underscores and non-ASCII letters stay in words.
    """
    trimmed = F.regexp_replace(line, EDGE_CONTROL, "")
    pieces = F.split(F.lower(trimmed), WORD_SEPARATORS)
    return F.coalesce(F.filter(pieces, lambda w: w != ""), F.array().cast("array<string>"))
