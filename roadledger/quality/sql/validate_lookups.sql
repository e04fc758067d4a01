WITH entries AS (
    SELECT *, regexp_replace(canonical, '[^\pL\p{Nd}]', '', 'g') AS letters FROM label_lookups
)
SELECT lookup_name, raw_value, 'unreachable' AS defect, canonical
FROM entries WHERE raw_value <> @label(raw_value)
UNION
SELECT lookup_name, raw_value, 'padded', canonical
FROM entries WHERE canonical <> @strip(canonical)
UNION
SELECT lookup_name, entry.raw_value, 'chained', entry.canonical
FROM entries entry JOIN entries other USING (lookup_name)
WHERE other.raw_value = entry.canonical AND other.canonical <> entry.canonical
UNION
SELECT lookup_name, entry.raw_value, 'near_twin', entry.canonical
FROM entries entry JOIN entries other USING (lookup_name, letters)
WHERE other.canonical <> entry.canonical
