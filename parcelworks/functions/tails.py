"""SQL expressions for the tail probabilities of test statistics.

The special functions come from the Commons Math library bundled with Spark, so p-values for
millions of tests can be computed without leaving the JVM.
"""

from __future__ import annotations

ALTERNATIVES = ("two-sided", "less", "greater")

# As the degrees of freedom grow, the beta function loses precision while Hill's expansion improves.
# At this cutoff, both are accurate to ten digits.
LARGE_DEGREES_OF_FREEDOM = 100_000


def normal_upper_tail(z: str) -> str:
    """Build SQL for the probability that a standard normal variable exceeds ``z``."""
    return f"(0.5D * {_special_function_sql('Erf', 'erfc', f'({z}) / sqrt(2)')})"


def chi_squared_upper_tail(statistic: str, dof: str) -> str:
    """Build SQL for the probability that a chi-squared variable exceeds ``statistic``."""
    return _special_function_sql(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({statistic}) / 2"
    )


def student_t_two_sided_p_value(t: str, dof: str) -> str:
    """Build SQL for the two-sided p-value of Student's t statistic. ``t`` may be infinite."""
    t_squared = f"pow({t}, 2)"
    denom = f"({dof} + {t_squared})"
    tail_prob = _special_function_sql(
        "Beta", "regularizedBeta", f"({dof}) / {denom}", f"({dof}) / 2", "0.5"
    )
    central_prob = _special_function_sql(
        "Beta", "regularizedBeta", f"{t_squared} / {denom}", "0.5", f"({dof}) / 2"
    )
    # Hill's normalising transformation (Algorithm 395, 1970).
    y = f"(({dof}) - 0.5D) * log1p({t_squared} / ({dof}))"
    z = f"sqrt({y}) * (1 + ({y} + 3) / (48 * pow(({dof}) - 0.5D, 2)))"
    return (
        f"CASE WHEN {dof} >= {LARGE_DEGREES_OF_FREEDOM} THEN 2 * {normal_upper_tail(z)}"
        f" WHEN {t_squared} < 1 THEN 1 - {central_prob} ELSE {tail_prob} END"
    )


def p_value_for_alternative(two_sided_p: str, statistic: str, alternative: str) -> str:
    """Build SQL for the p-value under ``alternative`` from a symmetric statistic's two-sided p-value."""
    return (
        f"CASE WHEN {alternative} = 'two-sided' THEN {two_sided_p}"
        f" WHEN ({alternative} = 'greater') = ({statistic} > 0) THEN {two_sided_p} / 2"
        f" ELSE 1 - {two_sided_p} / 2 END"
    )


def _special_function_sql(class_name: str, method: str, *args: str) -> str:
    all_not_null = " AND ".join(f"({arg}) IS NOT NULL" for arg in args)
    double_args = ", ".join(f"CAST({arg} AS DOUBLE)" for arg in args)
    call_sql = f"reflect('org.apache.commons.math3.special.{class_name}', '{method}', {double_args})"
    return f"IF({all_not_null}, CAST({call_sql} AS DOUBLE), NULL)"
