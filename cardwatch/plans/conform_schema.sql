-- Every feed line cast to the typed schema.
SELECT batch, line_no, ingest_ts,
  lower(CASE WHEN regexp_replace(regexp_replace(txkey, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(txkey, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(txkey, '^\s+', ''), '\s+$', '') END) AS txkey,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(locdt, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(locdt, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(locdt, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(locdt, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(locdt, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(locdt, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS locdt,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(loctm, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(loctm, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(loctm, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(loctm, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(loctm, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(loctm, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS loctm,
  lower(CASE WHEN regexp_replace(regexp_replace(chid, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(chid, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(chid, '^\s+', ''), '\s+$', '') END) AS chid,
  lower(CASE WHEN regexp_replace(regexp_replace(cano, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(cano, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(cano, '^\s+', ''), '\s+$', '') END) AS cano,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(contp, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(contp, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(contp, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(contp, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(contp, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(contp, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS contp,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(etymd, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(etymd, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(etymd, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(etymd, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(etymd, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(etymd, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS etymd,
  lower(CASE WHEN regexp_replace(regexp_replace(mchno, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(mchno, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(mchno, '^\s+', ''), '\s+$', '') END) AS mchno,
  lower(CASE WHEN regexp_replace(regexp_replace(acqic, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(acqic, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(acqic, '^\s+', ''), '\s+$', '') END) AS acqic,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(mcc, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(mcc, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(mcc, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(mcc, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(mcc, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(mcc, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS mcc,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(conam, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(conam, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(conam, '^\s+', ''), '\s+$', '') END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN regexp_replace(regexp_replace(conam, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(conam, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(conam, '^\s+', ''), '\s+$', '') END AS DOUBLE) END AS conam,
  CASE WHEN CASE WHEN regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '') END IS NULL THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '') END) IN ('1', '1.0', 'true') THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(ecfg, '^\s+', ''), '\s+$', '') END) IN ('0', '0.0', 'false') THEN false END AS ecfg,
  CASE WHEN CASE WHEN regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '') END IS NULL THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '') END) IN ('1', '1.0', 'true') THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(insfg, '^\s+', ''), '\s+$', '') END) IN ('0', '0.0', 'false') THEN false END AS insfg,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(iterm, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(iterm, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(iterm, '^\s+', ''), '\s+$', '') END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN regexp_replace(regexp_replace(iterm, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(iterm, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(iterm, '^\s+', ''), '\s+$', '') END AS DOUBLE) END AS iterm,
  CASE WHEN CASE WHEN regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '') END IS NULL THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '') END) IN ('1', '1.0', 'true') THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(bnsfg, '^\s+', ''), '\s+$', '') END) IN ('0', '0.0', 'false') THEN false END AS bnsfg,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(flam1, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flam1, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flam1, '^\s+', ''), '\s+$', '') END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN regexp_replace(regexp_replace(flam1, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flam1, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flam1, '^\s+', ''), '\s+$', '') END AS DOUBLE) END AS flam1,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(stocn, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(stocn, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(stocn, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(stocn, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(stocn, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(stocn, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS stocn,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(scity, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(scity, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(scity, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(scity, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(scity, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(scity, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS scity,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(stscd, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(stscd, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(stscd, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(stscd, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(stscd, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(stscd, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS stscd,
  CASE WHEN CASE WHEN regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '') END IS NULL THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '') END) IN ('1', '1.0', 'true') THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(ovrlt, '^\s+', ''), '\s+$', '') END) IN ('0', '0.0', 'false') THEN false END AS ovrlt,
  CASE WHEN CASE WHEN regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '') END IS NULL THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '') END) IN ('1', '1.0', 'true') THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flbmk, '^\s+', ''), '\s+$', '') END) IN ('0', '0.0', 'false') THEN false END AS flbmk,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(hcefg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(hcefg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(hcefg, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(hcefg, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(hcefg, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(hcefg, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS hcefg,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(csmcu, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(csmcu, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(csmcu, '^\s+', ''), '\s+$', '') END, '[+-]?[0-9]+(\.0)?') THEN TRY_CAST(regexp_extract(CASE WHEN regexp_replace(regexp_replace(csmcu, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(csmcu, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(csmcu, '^\s+', ''), '\s+$', '') END, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS csmcu,
  CASE WHEN regexp_full_match(CASE WHEN regexp_replace(regexp_replace(csmam, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(csmam, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(csmam, '^\s+', ''), '\s+$', '') END, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(CASE WHEN regexp_replace(regexp_replace(csmam, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(csmam, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(csmam, '^\s+', ''), '\s+$', '') END AS DOUBLE) END AS csmam,
  CASE WHEN CASE WHEN regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '') END IS NULL THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '') END) IN ('1', '1.0', 'true') THEN true WHEN lower(CASE WHEN regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '') = '' OR lower(regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '')) = 'nan' THEN NULL ELSE regexp_replace(regexp_replace(flg_3dsmk, '^\s+', ''), '\s+$', '') END) IN ('0', '0.0', 'false') THEN false END AS flg_3dsmk
FROM txn_feed
