-- uses: stage_enrolments
FROM stage_enrolments
