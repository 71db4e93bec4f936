"""Shared column expressions, all built from native Spark functions (no Python UDFs)."""

from marquee.functions.exprs import *
