"""Anonymized mock data for sensitive tables: profile, review, release, generate and publish with Spark."""

from tablemimic.schema import PROFILE_SCHEMA
from tablemimic.specs import DisclosurePolicy, MockSpec, Records, TableSpec

__all__ = ["PROFILE_SCHEMA", "DisclosurePolicy", "MockSpec", "Records", "TableSpec"]
__version__ = "0.1.0"
