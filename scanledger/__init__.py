"""Spark jobs for the reporting marts, registers and monitors of an imaging reading service."""

from scanledger.run import Run
from scanledger.session import build_session

__all__ = ["Run", "build_session"]
