"""Exceptions raised by this package."""


class GleaneryError(Exception):
    """Base class of all errors raised by this package."""


class DefinitionError(GleaneryError, ValueError):
    """An option, column binding or harvest argument failed validation before any work started."""


class RepositoryError(GleaneryError):
    """A repository returned no usable response, so the result would be incomplete."""


class TargetError(GleaneryError):
    """A harvest target is missing, has another layout, or was changed by another writer."""
