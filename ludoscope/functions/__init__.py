"""Column expressions shared by the models: text, keys, casts, nested fields."""

from ludoscope.functions.casts import (parse_date, parse_instant, plain_decimal,
                                       round_to_int)
from ludoscope.functions.keys import fingerprint, surrogate_key
from ludoscope.functions.nested import (esrb_name, genre_names,
                                        platform_names)
from ludoscope.functions.text import (is_blank, is_not_blank, title_key,
                                      trim_spaces)

__all__ = [
    "esrb_name", "fingerprint", "genre_names", "is_blank", "is_not_blank", "parse_date",
    "parse_instant", "plain_decimal", "platform_names", "round_to_int",
    "surrogate_key", "title_key", "trim_spaces",
]
