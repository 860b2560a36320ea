"""SQL expressions for synthetic Russian names, addresses and contacts, using ``RandomSampler``."""

from __future__ import annotations

from collections.abc import Sequence

from martwright.functions.addresses import LENIENT_PREFIXES
from martwright.functions.draws import RandomSampler

# Word stems that form a surname with -ов, a town name with -овск and a street name with -овая.
STEMS = (
    "Берёз",
    "Бобр",
    "Верес",
    "Вяз",
    "Гром",
    "Дрозд",
    "Дуб",
    "Журавл",
    "Кедр",
    "Клён",
    "Луг",
    "Мох",
    "Остр",
    "Порог",
    "Родник",
    "Сад",
    "Снег",
    "Сокол",
    "Туман",
    "Холм",
)
TOWN_ENDINGS = ("овск", "ово", "овка", "оград", "ополье")
STREET_TYPES = ("ул.", "наб.", "пл.")
MALE_NAMES = (
    "Антон",
    "Борис",
    "Вадим",
    "Глеб",
    "Денис",
    "Егор",
    "Захар",
    "Олег",
    "Роман",
    "Тимур",
)
FEMALE_NAMES = (
    "Алла",
    "Вера",
    "Дарья",
    "Ева",
    "Зоя",
    "Инна",
    "Кира",
    "Лидия",
    "Нина",
    "Ульяна",
)
EMAIL_LOCAL_PARTS = (
    "bereg",
    "kedr",
    "lug",
    "ostrov",
    "rodnik",
    "sneg",
    "sokol",
    "tuman",
)


def is_female(sampler: RandomSampler) -> str:
    """Return SQL for whether the person is female; all name parts use the same gender."""
    return f"({sampler.fraction('gender')} < 0.5)"


def last_name(sampler: RandomSampler) -> str:
    """Return SQL for a surname."""
    return f"concat({sampler.choice('surname', STEMS)}, if({is_female(sampler)}, 'ова', 'ов'))"


def first_name(sampler: RandomSampler) -> str:
    """Return SQL for a given name."""
    female, male = (
        sampler.choice("given name", names) for names in (FEMALE_NAMES, MALE_NAMES)
    )
    return f"if({is_female(sampler)}, {female}, {male})"


def patronymic(sampler: RandomSampler) -> str:
    """Return SQL for a patronymic, derived from the father's given name."""
    return f"concat({sampler.choice('father', MALE_NAMES)}, if({is_female(sampler)}, 'овна', 'ович'))"


def full_name(sampler: RandomSampler) -> str:
    """Return SQL for a full name: surname, given name and patronymic."""
    return f"concat_ws(' ', {last_name(sampler)}, {first_name(sampler)}, {patronymic(sampler)})"


def settlement(sampler: RandomSampler) -> str:
    """Return SQL for a settlement name prefixed with its abbreviated type."""
    prefix = sampler.choice(
        "settlement type", [prefix.strip() for prefix in LENIENT_PREFIXES]
    )
    suffix = sampler.choice("town ending", TOWN_ENDINGS)
    return f"concat({prefix}, ' ', {sampler.choice('town', STEMS)}, {suffix})"


def address(sampler: RandomSampler) -> str:
    """Return SQL for a one-line address: settlement, street, house and an unassigned postcode."""
    street_type = sampler.choice("street type", STREET_TYPES)
    street = sampler.choice("street", STEMS)
    house = sampler.integer("house", 1, 199)
    postcode = sampler.integer("postcode", 10_000, 99_999)
    parts = f"{settlement(sampler)}, ', ', {street_type}, ' ', {street}, 'овая, д. ', {house}, ', 0', {postcode}"
    return f"concat({parts})"


def cadastral_number(sampler: RandomSampler, ranges: Sequence[tuple[int, int]]) -> str:
    """Return SQL for a cadastral number: one random integer per range, separated by colons."""
    numbers = (
        sampler.integer(f"cadastre {i}", *bounds) for i, bounds in enumerate(ranges)
    )
    return f"concat_ws(':', {', '.join(numbers)})"


def phone(sampler: RandomSampler) -> str:
    """Return SQL for a phone number with a nonexistent area code."""
    return f"concat('+7 000 ', {sampler.integer('phone', 1_000_000, 9_999_999)})"


def email(sampler: RandomSampler) -> str:
    """Return SQL for an email address in the reserved ``.example`` domain."""
    number = sampler.integer("mailbox number", 1, 999_999)
    return f"concat({sampler.choice('mailbox', EMAIL_LOCAL_PARTS)}, {number}, '@mail.example')"
