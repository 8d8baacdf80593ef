"""The ids and code lists of one installation. A hub folder's ``settings.json`` overrides them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

# Default run date for the built-in queries. It is fixed to keep their results reproducible;
# the jobs take their run date as an argument.
RUN_DATE = date(2025, 3, 31)

# Hub attribute id of each learner column, in the order they appear in records.
ATTRIBUTES = {
    "user_id": "AtUserId000",
    "first_name": "AtFirstName",
    "last_name": "AtLastName0",
    "gender": "AtGender000",
    "position": "AtPosition0",
    "phase": "AtPhase0000",
    "is_sister": "AtIsSister0",
}

# Hub data element id of each event column.
ELEMENTS = {
    "user_id": "DeUserId000",
    "first_name": "DeFirstName",
    "last_name": "DeLastName0",
    "course_id": "DeCourseId0",
    "course_stage": "DeStage0000",
    "module": "DeModule000",
    "score": "DeScore0000",
    "category": "DeCategory0",
    "certificate_issued": "DeCertified",
    "completion_status": "DeComplete0",
}

# Job titles with a matching hub option. The option code is the title in upper snake case.
POSITIONS = (
    "Nurse",
    "Midwife",
    "Doctor",
    "Lab Technician",
    "Clinical Officer",
    "Cashier",
    "Accountant",
    "Records",
    "Stores",
    "Pharmacist",
    "Counsellor",
    "Administrator",
    "In-Charge",
    "HUMC",
)
POSITION_CODES = {
    title: title.upper().replace(" ", "_").replace("-", "_") for title in POSITIONS
}

# Hub option codes for the other LMS profile labels.
GENDER_CODES = {"Female": "FEMALE", "Male": "MALE"}
PHASE_CODES = {"Intensive": "ACTIVE", "Certified": "ALUMNI"}

# National server ids that map to the hub's default category option combo.
NATIONAL_DEFAULT_COMBOS = ("CocDefault1", "CocDefault2", "CocDefault3", "CocDefault4")


@dataclass(frozen=True)
class Settings:
    """Configuration for mapping LMS records and national values to hub metadata.

    ``countries`` maps each country id to the hub org unit ``group`` containing its facilities and
    the ids of the ``elements`` to transfer. If unset, both lists are read from the hub metadata.
    """

    learner_type: str = "TypeLearner"
    learning_program: str = "PrgLearning"
    learning_stage: str = "StgLearning"
    courses_program: str = "PrgCourses1"
    courses_stage: str = "StgCourses1"
    course_options: str = "OptCourses1"
    module_options: str = "OptModules1"
    test_category: int = 54
    stored_by: str = "hubsync"
    resend_transferred: bool = True
    unknown_gender: str = "UNKNOWN"
    default_combo: str = "CocDefault0"
    national_default_combos: tuple[str, ...] = NATIONAL_DEFAULT_COMBOS
    attributes: Mapping[str, str] = field(default_factory=ATTRIBUTES.copy)
    elements: Mapping[str, str] = field(default_factory=ELEMENTS.copy)
    gender_codes: Mapping[str, str] = field(default_factory=GENDER_CODES.copy)
    position_codes: Mapping[str, str] = field(default_factory=POSITION_CODES.copy)
    phase_codes: Mapping[str, str] = field(default_factory=PHASE_CODES.copy)
    countries: Mapping[str, Mapping] | None = None

    @property
    def synced_programs(self) -> tuple[str, str]:
        """The programs whose events are synced from the LMS."""
        return self.learning_program, self.courses_program

    @classmethod
    def from_dict(cls, overrides: Mapping) -> Settings:
        """Build settings from ``overrides``, using defaults for any omitted fields and ids."""
        kwargs = dict(overrides)
        for name, defaults in (("attributes", ATTRIBUTES), ("elements", ELEMENTS)):
            id_overrides = kwargs.get(name, {})
            if unknown_keys := sorted(id_overrides.keys() - defaults.keys()):
                raise ValueError(f"Unknown {name}: {', '.join(unknown_keys)}")
            kwargs[name] = defaults | id_overrides
        return cls(**kwargs)
