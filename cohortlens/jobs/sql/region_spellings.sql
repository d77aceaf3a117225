-- Variant region names with their canonical labels. The overseas ones apply to students only.
SELECT * FROM (
    VALUES
        ('Auvergne-Rhone-Alpes', 'Auvergne-Rhône-Alpes'),
        ('Bourgogne-Franche-Comte', 'Bourgogne-Franche-Comté'),
        ('Centre-Val de Loire', 'Centre-Val-de-Loire'),
        ('Grand-Est', 'Grand Est'),
        ('Ile-de-France', 'Île-de-France'),
        ('Pays-de-la-Loire', 'Pays de la Loire'),
        ('Provence-Alpes-Cote-d-Azur', 'Provence-Alpes-Côte d''Azur')
) AS mainland (spelling, label)
UNION ALL
SELECT unnest(['Guadeloupe', 'Martinique', 'Réunion', 'La Réunion', 'Guyane', 'DOM']), 'DROM'
