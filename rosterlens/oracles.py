"""Index of the reference SQL by query name, for tests that compare results."""

from __future__ import annotations

from rosterlens.plans import reference_sql as Q


def oracle_queries() -> dict[str, str]:
    return {
        "active_subjects": Q.ACTIVE_SUBJECTS_SQL,
        "syllabus": Q.SYLLABUS_SQL,
        "teacher_assignments": Q.TEACHER_ASSIGNMENTS_SQL,
        "scheduled_teacher_sets": Q.SCHEDULED_TEACHER_SETS_SQL,
        "subjects_without_guarantor": Q.SUBJECTS_WITHOUT_GUARANTOR_SQL,
        "subjects_with_several_guarantors": Q.SUBJECTS_WITH_SEVERAL_GUARANTORS_SQL,
        "missing_lecturer": Q.MISSING_LECTURER_SQL,
        "missing_exercise_teacher": Q.MISSING_EXERCISE_TEACHER_SQL,
        "missing_seminar_leader": Q.MISSING_SEMINAR_LEADER_SQL,
        "guarantor_not_teaching": Q.GUARANTOR_NOT_TEACHING_SQL,
        "guarantor_not_lecturing": Q.GUARANTOR_NOT_LECTURING_SQL,
        "lecturers_without_lectures": Q.LECTURERS_WITHOUT_LECTURES_SQL,
        "exercise_teachers_without_exercises": Q.EXERCISE_TEACHERS_WITHOUT_EXERCISES_SQL,
        "seminar_leaders_without_seminars": Q.SEMINAR_LEADERS_WITHOUT_SEMINARS_SQL,
        "lectures_by_unlisted_teachers": Q.LECTURES_BY_UNLISTED_TEACHERS_SQL,
        "exercises_by_unlisted_teachers": Q.EXERCISES_BY_UNLISTED_TEACHERS_SQL,
        "seminars_by_unlisted_teachers": Q.SEMINARS_BY_UNLISTED_TEACHERS_SQL,
        "idle_roster_teachers": Q.IDLE_ROSTER_TEACHERS_SQL,
        "role_conflict": Q.ROLE_CONFLICT_SQL,
        "guarantor_name_mismatch": Q.GUARANTOR_NAME_MISMATCH_SQL,
        "roster_member_with_zero_load": Q.ROSTER_MEMBER_WITH_ZERO_LOAD_SQL,
        "programme_common_subjects": Q.PROGRAMME_COMMON_SUBJECTS_SQL,
        "faculty_departments": Q.FACULTY_DEPARTMENTS_SQL,
        "null_profile": Q.NULL_PROFILE_SQL,
        "event_types_in_use": Q.EVENT_TYPES_IN_USE_SQL,
        "academic_year_of_fetch": Q.ACADEMIC_YEAR_OF_FETCH_SQL,
        "orphan_events": Q.ORPHAN_EVENTS_SQL,
        "cross_department_codes": Q.CROSS_DEPARTMENT_CODES_SQL,
        "repeated_catalogue_keys": Q.REPEATED_CATALOGUE_KEYS_SQL,
        "codebook_coverage_gaps": Q.CODEBOOK_COVERAGE_GAPS_SQL,
        "feed_quality_report": Q.FEED_QUALITY_REPORT_SQL,
        "normalise_timetable": Q.NORMALISE_TIMETABLE_SQL,
        "parse_id_lists": Q.PARSE_ID_LISTS_SQL,
        "volatile_column_dedupe": Q.VOLATILE_COLUMN_DEDUPE_SQL,
        "unique_code_subjects": Q.UNIQUE_CODE_SUBJECTS_SQL,
        "merge_timetable_refetch": Q.MERGE_TIMETABLE_REFETCH_SQL,
        "merge_catalogue_refetch": Q.MERGE_CATALOGUE_REFETCH_SQL,
        "roster_with_names": Q.ROSTER_WITH_NAMES_SQL,
        "teacher_directory": Q.TEACHER_DIRECTORY_SQL,
        "programme_search": Q.PROGRAMME_SEARCH_SQL,
        "workplace_list": Q.WORKPLACE_LIST_SQL,
        "teacher_subject_type_matrix": Q.TEACHER_SUBJECT_TYPE_MATRIX_SQL,
        "guarantor_among_scheduled": Q.GUARANTOR_AMONG_SCHEDULED_SQL,
        "teacher_workload_summary": Q.TEACHER_WORKLOAD_SUMMARY_SQL,
        "findings_table": Q.FINDINGS_TABLE_SQL,
        "finding_counts": Q.FINDING_COUNTS_SQL,
        "clean_subjects": Q.CLEAN_SUBJECTS_SQL,
        "teacher_findings_digest": Q.TEACHER_FINDINGS_DIGEST_SQL,
        "full_audit": Q.FULL_AUDIT_SQL,
        "audit_selected_rules": Q.AUDIT_SELECTED_RULES_SQL,
        "department_scope_audit": Q.DEPARTMENT_SCOPE_AUDIT_SQL,
        "faculty_scope_audit": Q.FACULTY_SCOPE_AUDIT_SQL,
        "teacher_scope_audit": Q.TEACHER_SCOPE_AUDIT_SQL,
        "programme_scope_audit": Q.PROGRAMME_SCOPE_AUDIT_SQL,
        "department_scorecard": Q.DEPARTMENT_SCORECARD_SQL,
        "report_preview": Q.REPORT_PREVIEW_SQL,
        "flatten_for_export": Q.FLATTEN_FOR_EXPORT_SQL,
        "normalise_catalogue": Q.NORMALISE_CATALOGUE_SQL,
        "land_snapshot_tables": Q.LAND_SNAPSHOT_TABLES_SQL,
        "write_report_set": Q.WRITE_REPORT_SET_SQL,
        "export_reports_xlsx": Q.EXPORT_REPORTS_XLSX_SQL,
        "export_reports_csv": Q.EXPORT_REPORTS_CSV_SQL,
        "streaming_timetable_upsert": Q.STREAMING_TIMETABLE_UPSERT_SQL,
        "streaming_unlisted_teacher_alerts": Q.STREAMING_UNLISTED_TEACHER_ALERTS_SQL,
        "streaming_department_event_counts": Q.STREAMING_DEPARTMENT_EVENT_COUNTS_SQL,
        "year_on_year_revisions": Q.YEAR_ON_YEAR_REVISIONS_SQL,
        "unscheduled_teaching": Q.UNSCHEDULED_TEACHING_SQL,
        "roster_share_consistency": Q.ROSTER_SHARE_CONSISTENCY_SQL,
        "accreditation_comparison": Q.ACCREDITATION_COMPARISON_SQL,
        "double_booked_slots": Q.DOUBLE_BOOKED_SLOTS_SQL,
        "scope_audit_findings": Q.SCOPE_AUDIT_FINDINGS_SQL,
        "audit_progress": Q.AUDIT_PROGRESS_SQL,
        "timetable_change_notices": Q.TIMETABLE_CHANGE_NOTICES_SQL,
        "roster_corrections": Q.ROSTER_CORRECTIONS_SQL,
        "sorted_audit_reports": Q.SORTED_AUDIT_REPORTS_SQL,
    }
