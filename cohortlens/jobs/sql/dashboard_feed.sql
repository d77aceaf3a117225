-- uses: dashboard_page_overview dashboard_page_gender_age dashboard_page_territories
FROM dashboard_page_overview UNION ALL FROM dashboard_page_gender_age UNION ALL FROM dashboard_page_territories
