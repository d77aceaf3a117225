-- uses: unified_mart
FROM unified_mart
