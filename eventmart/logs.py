"""Logging configuration for jobs run from the command line."""

from __future__ import annotations

import logging
from logging.handlers import RotatingFileHandler
from pathlib import Path

_FORMAT = "%(asctime)s %(levelname)s %(name)s: %(message)s"
_FILE_LEVELS = {"debug.log": logging.DEBUG, "error.log": logging.ERROR}
_FILE_BYTES = 10 << 20
_LOG_BACKUP_COUNT = 5


def configure_logging(log_dir: str | None = None) -> None:
    """Log INFO and above to stderr. If a local ``log_dir`` is given, also write rotating debug and error logs there."""
    handlers = {logging.StreamHandler(): logging.INFO}
    if log_dir:
        Path(log_dir).mkdir(parents=True, exist_ok=True)
        for name, level in _FILE_LEVELS.items():
            handlers[
                RotatingFileHandler(
                    Path(log_dir, name), "a", _FILE_BYTES, _LOG_BACKUP_COUNT, "utf-8"
                )
            ] = level

    logger = logging.getLogger("eventmart")
    logger.setLevel(logging.DEBUG)
    for handler, level in handlers.items():
        handler.setLevel(level)
        handler.setFormatter(logging.Formatter(_FORMAT))
        logger.addHandler(handler)
