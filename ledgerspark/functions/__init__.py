"""Column helpers shared by the operators."""

from ledgerspark.functions.dates import (age_in_days, before_cut, cut_literal, hours_crossed,
                                         parse_setting_date)
from ledgerspark.functions.money import (money, round_half_up_to_places, times_rate_rounded)

__all__ = ["age_in_days", "before_cut", "cut_literal", "hours_crossed", "parse_setting_date",
           "money", "round_half_up_to_places", "times_rate_rounded"]
