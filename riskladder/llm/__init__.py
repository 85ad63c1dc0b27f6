"""Text corpus preprocessing for language model training: cleaning, deduplication, domain mixing and tokenization.

The rest of the library does not depend on this package. Its operators share these conventions:

* Null text is treated as an empty string, and empty input produces empty output.
* Every input row produces an output row, even if its id is null or duplicated.
* Extra columns never affect the result. Operators that pass input columns through overwrite any column with the
  same name as an output column.
"""
