SELECT modality, unnest(tags) AS series_tag
FROM (
    VALUES ('CT', ['CT', 'CT_ASMT']), ('MRI', ['MR', 'MR_ASMT']), ('XR', ['ASMT', 'CR', 'DX']),
        ('MMG', ['ASMT', 'MG'])
) AS accepted (modality, tags)
