-- uses: unified_mart_versions
SELECT * EXCLUDE (version) FROM unified_mart_versions WHERE version = 'new'
