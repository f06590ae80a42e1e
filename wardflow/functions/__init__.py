"""Column expressions used across the study (all JVM-side built-ins)."""

from wardflow.functions.codes import code_rule_match, any_prefix
from wardflow.functions.clinical import age_at, hours_between, shifted, guarded_ratio
from wardflow.functions.exact import exact_mean, exact_sum
