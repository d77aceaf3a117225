-- uses: gender_summary
FROM gender_summary
