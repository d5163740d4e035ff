"""Custom exceptions raised by the library."""


class ConfigError(ValueError):
    """The configuration is malformed, incomplete, or references something that does not exist."""


class DuplicateKeys(ValueError):
    """A merge source contains duplicate keys, so the result would be nondeterministic."""


class WriteConflict(RuntimeError):
    """A concurrent writer modified the table. Nothing was committed."""


class JobFailed(RuntimeError):
    """A job stage failed, as recorded in the run and error logs. ``__cause__`` holds the error."""


class JobRefused(JobFailed):
    """A non-retryable job failure caused by invalid configuration."""
