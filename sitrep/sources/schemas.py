"""Declared schemas of the landed registers.

Every reader passes one of these, so a changed or damaged input fails at the
scan instead of changing types further down.  Timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_ANSWERS = "array<struct<value: string>>"

DDL = {
    "lab_samples": """
        sample_id bigint, date_of_case_detection date, received_at timestamp,
        camp_patients_residence string, nationality string, sample_type string,
        laboratory_result string, age string, sex string, lab_name string""",
    "case_linelist": """
        case_id bigint, nationality string, edition_year int,
        date_of_case_detection string, date_of_specimen_collection string,
        date_of_lab_result_received string, date_of_death double, age_in_years string,
        sex string, upazilla string, camp_of_residence string, x30_day_outcome string,
        go_data_case_id string, remarks string""",
    "case_documents": f"""
        id string, visual_id string, deleted boolean, updated_at timestamp,
        classification string, gender string, outcome_id string, risk_level string,
        pregnancy_status string, date_of_reporting string, date_of_onset string,
        date_of_outcome string, date_become_case string,
        age struct<years: int, months: int>,
        date_ranges array<struct<type_id: string, start_date: string, end_date: string,
                                 center_name: string>>,
        questionnaire_answers_health_facility {_ANSWERS},
        questionnaire_answers_nationality {_ANSWERS},
        questionnaire_answers_lab_result {_ANSWERS},
        questionnaire_answers_symptoms {_ANSWERS},
        questionnaire_answers_pre_existing_condition {_ANSWERS},
        questionnaire_answers_date_sample_collected {_ANSWERS},
        questionnaire_answers_fever {_ANSWERS},
        questionnaire_answers_cough {_ANSWERS}""",
    "facilities": "uid bigint, name string, upazila string",
    "facility_returns": """
        submission_id bigint, uid string, activity_type_select int,
        date_time_submission timestamp, date_report date,
        health_fac_info_pat_severity string, health_fac_info_special_needs string,
        health_fac_info_sari_beds string, health_fac_info_non_sari_beds string,
        health_fac_info_standby_beds string, health_fac_info_contact_number_referral string,
        activity_info_admissions_m string, activity_info_admissions_f string,
        activity_info_discharges_m string, activity_info_discharges_f string,
        activity_info_deaths_m string, activity_info_deaths_f string,
        activity_info_referrals_out string, activity_info_admissions_fdmn string,
        activity_info_admissions_host string, activity_info_current_admit_mild string,
        activity_info_current_admit_moderate string,
        activity_info_current_admit_mild_moderate string,
        activity_info_current_admit_severe string, activity_info_current_admit_critical string,
        activity_info_current_admit_suspected string,
        activity_info_current_admit_confirmed string,
        activity_info_total_current_admit string, activity_info_total_beds string,
        activity_info_staff_on_duty string, activity_info_oxygen_cylinders string""",
    "household_visits": """
        report_id bigint, team_id bigint, reporting_year int, week int, camp string,
        block string, c1_total_hh_visited_week bigint,
        red_symptoms_m_less_5 bigint, red_symptoms_m_5_59 bigint, red_symptoms_m_60 bigint,
        red_symptoms_f_less_5 bigint, red_symptoms_f_5_59 bigint, red_symptoms_f_60 bigint,
        yellow_symptoms_m_less_5 bigint, yellow_symptoms_m_5_59 bigint,
        yellow_symptoms_m_60 bigint, yellow_symptoms_f_less_5 bigint,
        yellow_symptoms_f_5_59 bigint, yellow_symptoms_f_60 bigint,
        total_yellow_symptoms bigint, total_red_symptoms bigint""",
    "camp_blocks": "camp string, block string, total_families bigint, total_individuals bigint",
    "death_reports": """
        report_id bigint, edition_year int, isoyear int, isoweek int, age_in_years double,
        age_in_days double, sex string, probable_cause_of_death string, camp_zone string,
        camp string""",
    "quarantine_reports": """
        report_id bigint, timestamp string, location_of_facility string, facility_name string,
        supporting_agency string, new_admissions_in_the_last_24_hours_individuals string,
        current_occupancy_individuals string, cumulative_contacts_individuals string,
        cumulative_new_arrivals_travellers_individuals string,
        number_of_rooms_shelters_currently_functional string,
        number_of_rooms_shelters_currently_filled string""",
    "daily_tests": """
        date string, fdmn double, host double, fdmn_positive double, host_positive double,
        outside_district double""",
    "national_series": """
        iso_code string, date string, new_tests double, new_cases double, new_deaths double,
        population double, total_cases double, stringency_index double""",
    "population": "location string, population bigint",
}


def schema_of(name: str) -> StructType:
    """The declared StructType of a register."""
    return StructType.fromDDL(" ".join(DDL[name].split()))


TABLES = tuple(DDL)
