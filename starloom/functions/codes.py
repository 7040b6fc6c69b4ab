"""Code-to-label mappings of the warehouse.

Each mapping is matched against the code after trimming spaces and
upper-casing it; anything not listed becomes ``"n/a"``.  The labels are output
data, so they are kept exactly as the warehouse publishes them, including the
spelling ``Mountian``.
"""

from __future__ import annotations

# CRM marital status codes.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# CRM gender codes; spelled-out words are not accepted here.
CRM_GENDER = {"F": "Female", "M": "Male"}

# Product line codes (the mountain label is spelled "Mountian" in the output).
PRODUCT_LINE = {"M": "Mountian", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender codes and words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country codes and their standard names; other values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Label of a missing or unknown code.
MISSING = "n/a"
