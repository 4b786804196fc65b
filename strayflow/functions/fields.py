"""Expressions that perturb and format individual record fields.

These functions take and return SQL strings. A record has dozens of fields, and parsing one string is much faster
than making hundreds of ``Column`` calls.
"""

from __future__ import annotations

import sys

# Perturbation changes a count by 10%, rounding the result down, and a rate by 0.01.
COUNT_DIVISOR = 10
RATE_STEP = 0.01

_LARGEST_INTEGER = 2**63 - 1

# Doubles at or above this value are already integral, and flooring them risks integer overflow.
_LARGE_DOUBLE_THRESHOLD = "1e17D"

_HUNDREDTHS = f"split('{','.join(f'{step / 100:.2f}' for step in range(101))}', ',')"


def random_step(row_hash: str, field_index: int) -> str:
    """Sample -1, 0 or 1 uniformly from a 64-bit ``row_hash``, independently for each ``field_index``."""
    return f"(pmod(xxhash64({row_hash}, {field_index}), 3) - 1)"


def perturb_rate(value: str, step: str) -> str:
    """Perturb a rate by a ``step`` of -1, 0 or 1, clamping the result to [0, 1]."""
    return f"least(1D, greatest(0D, {value} + {RATE_STEP}D * {step}))"


def perturb_integer(value: str, step: str) -> str:
    """Perturb a count using exact integer arithmetic, clamping the result between 0 and the maximum bigint."""
    decreased = f"{value} - 1 - ({value} - 1) div {COUNT_DIVISOR}"
    increased = (
        f"{value} + least({value} div {COUNT_DIVISOR}, {_LARGEST_INTEGER} - {value})"
    )
    return f"if({value} <= 0, 0, CASE {step} WHEN -1 THEN {decreased} WHEN 1 THEN {increased} ELSE {value} END)"


def perturb_double(value: str, step: str, as_text: bool = False) -> str:
    """Perturb a double-typed count, keeping it integral and non-negative. ``as_text`` formats it as plain digits."""
    perturbed = f"{value} + {step} * {value} / {COUNT_DIVISOR}"
    floored = f"greatest(0, floor({perturbed}))"
    capped = f"least({perturbed}, {sys.float_info.max}D)"
    if as_text:
        return f"if({value} < {_LARGE_DOUBLE_THRESHOLD}, string({floored}), format_string('%.0f', {capped}))"
    return f"if({value} < {_LARGE_DOUBLE_THRESHOLD}, double({floored}), {capped})"


def if_finite(value: str, result: str) -> str:
    """Return ``result`` if ``value`` is finite; pass null, NaN and infinite values through unchanged."""
    return f"if(abs({value}) < double('inf'), {result}, {value})"


def format_rate(value: str) -> str:
    """Format a number in [0, 1] to two decimals using a lookup table, which is much faster than string formatting."""
    return f"get({_HUNDREDTHS}, int({value} * 100 + 0.5D))"


def format_two_decimals(value: str) -> str:
    """Format a finite double to two decimals, rounding its shortest form half away from zero. Zero is unsigned."""
    can_use_lookup = f"{value} >= 0 AND {value} <= 1 AND abs({value} * 100 - rint({value} * 100)) < 0.4D"
    rounded = f"coalesce(string(try_cast({value} AS decimal(18, 2))), format_string('%.2f', {value}))"
    return f"if({can_use_lookup}, {format_rate(value)}, {rounded})"


def disable_whole_stage_codegen(value: str) -> str:
    """Wrap ``value`` in an identity lambda to disable whole-stage code generation for its projection.

    A projection that transforms every field would otherwise be fused into one method of over 8,000 bytes, which the
    JVM never JIT-compiles. With the lambda, Spark generates small methods that run several times faster.
    """
    return f"get(transform(array({value}), same -> same), 0)"
