"""Exceptions raised to abort a job."""


class Refused(Exception):
    """A job was deliberately aborted before it could write invalid data."""


class MissingTableError(Refused):
    """A required table does not exist."""


class SchemaMismatch(Refused):
    """A table's columns or types do not match the expected schema."""


class DisclosureRisk(Refused):
    """Continuing could disclose personal data."""


class UnknownName(Refused):
    """The named dataset, family, column or alphabet is not defined."""


class SizeLimitError(Refused):
    """Configuration data that is expected to be small exceeds its size limit."""
