"""Custom exceptions raised by the library."""


class ThrongError(Exception):
    """Base class that lets callers distinguish expected library errors from unexpected failures."""


class InvalidTaxonomy(ThrongError):
    """A taxonomy is missing, malformed or not a forest."""


class InvalidCut(ThrongError):
    """A cut does not have exactly one node on every root-to-leaf path."""


class UnreachableAnonymity(ThrongError):
    """Even the fully generalized table does not satisfy the requested privacy criteria."""


class RefusedDelivery(ThrongError):
    """Input files are malformed and the caller does not allow skipping them."""


class TooLarge(ThrongError):
    """An input that must be small, such as a settings table, exceeds its size limit."""


class MissingSharedFolder(ThrongError):
    """A cluster session is not configured with a shared directory accessible to all executors."""
