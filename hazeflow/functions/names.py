"""City name normalization, so that formatting variants of a name compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no Unicode normalization, and its lowercasing depends on the JVM locale. These two
# libraries are bundled with Spark and provide both operations without a Python UDF.
_NFC_NORMALIZE_METHOD = "com.ibm.icu.text.Normalizer", "compose"
_LOWERCASE_METHOD = "org.apache.commons.lang3.StringUtils", "toRootLowerCase"


def normalize_name(name: Column) -> Column:
    """Convert ``name`` to lowercase NFC, trimming and collapsing ASCII whitespace.

    Accents are preserved. ``name`` must not be null.
    """
    with_compatibility_forms = F.lit(False)
    nfc_name = F.java_method(
        *map(F.lit, _NFC_NORMALIZE_METHOD), name, with_compatibility_forms
    )
    lowercase_name = F.java_method(*map(F.lit, _LOWERCASE_METHOD), nfc_name)
    return F.trim(F.regexp_replace(lowercase_name, r"\s+", " "))
