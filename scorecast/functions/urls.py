"""URL features: character entropy, digit count and length."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scorecast.functions import kernels

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
DIGIT_PATTERN = r"\p{Nd}"

# Array lambdas are interpreted, so counting characters with them is several times slower than vectorized NumPy.
character_entropy = F.arrow_udf(kernels.character_entropy, DoubleType())


def url_entropy(url: Column) -> Column:
    """Compute the Shannon entropy, in bits, of the whitespace-trimmed URL's characters. Returns 0 if it is empty."""
    return character_entropy(F.btrim(F.make_valid_utf8(url), F.lit(WHITE_SPACE)))


def digit_count(text: Column) -> Column:
    """Count decimal digits in any Unicode script."""
    return F.regexp_count(text, F.lit(DIGIT_PATTERN))


def url_columns(url: Column) -> dict[str, Column]:
    """Return a post's URL features, keyed by column name."""
    return {
        "entropy": url_entropy(url),
        "no_of_digits": digit_count(url),
        "url_length": F.length(url),
    }
